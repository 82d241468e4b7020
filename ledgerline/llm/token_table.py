"""Token ids by a table of distinct strings.

Where tokens cannot cross certain places in a text, the strings between these places are
tokenized once each and their ids put back by position. A Python worker keeps its table
from one portion of text to the next, up to a bound, and a smaller one between tasks, when
the memory may be needed for other work.
"""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa

RESTING = 300_000

_tables: dict = {}


class TokenTable:
    """`encode` gives the ids of each of a list of strings, as unsigned 32-bit bytes."""

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]], most: int):
        self.encode = encode
        self.most = most
        self.known: dict[str, bytes] = {}

    @classmethod
    def kept(cls, name: tuple, make: Callable[[], Callable[[list[str]], Iterable[bytes]]], most: int) -> "TokenTable":
        """This worker's table of that name, for use in a `with` statement that lasts as long
        as the task; past `most` strings it starts anew."""
        if name not in _tables:
            _tables[name] = cls(make(), most)
        return _tables[name]

    def __enter__(self) -> "TokenTable":
        return self

    def __exit__(self, *failure) -> None:
        if len(self.known) > RESTING:
            self.known = {}

    def ids(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all strings one after another, and how many each string has."""
        coded = strings.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        found = list(map(self.known.get, distinct))
        if new := [x for x, ids in zip(distinct, found) if ids is None]:
            if len(self.known) + len(new) > self.most:
                self.known.clear()
                new = distinct
            self.known.update(zip(new, self.encode(new)))
            found = [self.known[x] for x in distinct]
        put_back = pa.array(found, pa.large_binary()).take(coded.indices)
        edges = np.frombuffer(put_back.buffers()[1], np.int64, len(put_back) + 1) if len(put_back) else np.zeros(1, np.int64)
        return np.frombuffer(put_back.buffers()[2] or b"", np.uint32, edges[-1] // 4), np.diff(edges) // 4
