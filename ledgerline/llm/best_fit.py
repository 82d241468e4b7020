"""Packing of token pieces as they come, with a fixed number of open sequences.

Every piece goes into the open sequence that it fills most. Open sequences are found by a
bitset with one bit for each amount of free space, so a step takes the same time however
many are open. Where no open sequence has room, a new one opens; if too many are open then,
the fullest closes. Places are final at once, so a task holds the open sequences and one
batch of pieces, whatever the size of the corpus.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP_PIECES = 16384
MOST_OPEN = 512


class OpenSequences:
    """`free` has bit k set while a sequence with room for k more tokens is open."""

    def __init__(self, capacity: int, most: int):
        self.capacity, self.most = capacity, most
        self.free = self.opened = self.open = 0
        self.by_room: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _take(self, least: int) -> tuple[int, int]:
        """Takes out the fullest open sequence with at least so much room."""
        fitting = self.free >> least
        room = least + (fitting & -fitting).bit_length() - 1
        number = self.by_room[room].pop()
        if not self.by_room[room]:
            self.free ^= 1 << room
        self.open -= 1
        return number, room

    def place(self, length: int) -> tuple[int, int]:
        """The number of the sequence that a piece goes into, and the tokens before it."""
        if self.free >> length:
            number, room = self._take(length)
        else:
            if self.open == self.most:
                self._take(1)
            number, room = self.opened, self.capacity
            self.opened += 1
        if left := room - length:
            self.by_room[left].append(number)
            self.free |= 1 << left
            self.open += 1
        return number, self.capacity - room


def packed_as_they_come(pieces: DataFrame, expected: int, capacity: int = 2048, most_open: int = MOST_OPEN) -> DataFrame:
    """The same pieces with sequence_id and offset (the tokens before the piece in its
    sequence). Needs the column length, from 1 to `capacity`, and passes others on; it
    replaces columns of its own names. expected: about how many pieces there are, from which
    the number of groups follows. Repeated rows are packed as often as they come; an empty
    table gives an empty one.

    Pieces are dealt to groups, and put in order, by a hash of their place in the input: long
    and short ones come mixed, no doc_id can fill a group, and a task that runs again finds
    them as before. So give pieces cut from stored documents, or stored themselves.
    """
    pieces = pieces.drop("sequence_id", "offset")
    names = pieces.columns
    schema = pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences, group = OpenSequences(capacity, most_open), None
        for batch in batches:
            if not batch.num_rows:
                continue
            if group is None:
                group = batch["dealt_to"][0].as_py()
            placed = np.array([sequences.place(n) for n in batch["length"].to_pylist()], dtype=np.int64)
            columns = [*[batch[x] for x in names], pa.array((group << 32) + placed[:, 0]), pa.array(placed[:, 1])]
            yield pa.RecordBatch.from_arrays(columns, [*names, "sequence_id", "offset"])

    groups = int(expected) // GROUP_PIECES + 1
    numbered = pieces.withColumn("dealt_by", F.xxhash64(F.monotonically_increasing_id()))
    dealt = numbered.withColumn("dealt_to", F.pmod("dealt_by", F.lit(groups)))
    return dealt.repartition("dealt_to").sortWithinPartitions("dealt_to", "dealt_by").mapInArrow(pack, schema)
