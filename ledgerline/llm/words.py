"""Words of many texts at once, as numpy arrays over an Arrow batch.

A word is a longest run of bytes other than the space and \\t \\n \\v \\f \\r. Texts are
handled in portions of a few MB, so memory is bounded by the portion or by the longest
single text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PORTION_BYTES = 4 << 20
PORTION_ROWS = 4096

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**64, 256, dtype=np.uint64)
_STEP = 0x9E3779B97F4A7C15
_LOW = 1 << 12


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each 64-bit value over all the others."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(32))


def _powers(step: int, n: int) -> np.ndarray:
    """step**0 .. step**(n - 1) modulo 2**64."""
    out = np.full(n, step % 2**64, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out, out=out)


@dataclass
class Texts:
    """The bytes of several texts, one after another, and where each text begins."""

    data: np.ndarray
    edges: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Nulls count as empty texts."""
        column = pc.fill_null(pc.cast(column, pa.large_string()), "")
        edges = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
        data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[edges[0] : edges[-1]]
        return cls(data, edges - edges[0])

    def __len__(self) -> int:
        return len(self.edges) - 1

    def counts(self, marked: np.ndarray) -> np.ndarray:
        """How many of each text's bytes are marked."""
        total = np.concatenate([[0], np.cumsum(marked, dtype=np.int64)])
        return np.diff(total[self.edges])

    def spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the longest runs of marked bytes; none crosses two texts."""
        before = np.concatenate([[False], inside[:-1]]) if len(inside) else inside.copy()
        after = np.concatenate([inside[1:], [False]]) if len(inside) else inside.copy()
        inner = self.edges[(self.edges > 0) & (self.edges < len(inside))]
        before[inner] = False
        after[inner - 1] = False
        return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of all words."""
        return self.spans(~IS_SPACE[self.data])

    @cached_property
    def first(self) -> np.ndarray:
        """Index of each text's first word, and the number of words at the end."""
        return np.searchsorted(self.words[0], self.edges)

    @cached_property
    def _sums(self) -> np.ndarray:
        sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
        high = _powers(pow(_STEP, _LOW, 2**64), len(self.data) // _LOW + 1)
        powers = np.multiply.outer(high, _powers(_STEP, _LOW)).ravel()[: len(self.data)]
        powers *= _BYTE_VALUES[self.data]
        np.cumsum(powers, out=sums[1:])
        return sums

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of byte spans; equal bytes have equal hashes everywhere."""
        back = pow(_STEP, -1, 2**64)
        high, low = _powers(pow(back, _LOW, 2**64), len(self.data) // _LOW + 1), _powers(back, _LOW)
        spans = (self._sums[ends] - self._sums[starts]) * high[starts // _LOW] * low[starts % _LOW]
        return mixed(spans + (ends - starts).astype(np.uint64))

    @cached_property
    def word_hashes(self) -> np.ndarray:
        return self.hashes(*self.words)


def joined(texts: Texts, kept: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The kept words (all by default) of each text with one space between them: the
    bytes, where each text begins, and where each kept word begins."""
    starts, ends = texts.words
    owner = owner_of(texts.first)
    if kept is not None:
        starts, ends, owner = starts[kept], ends[kept], owner[kept]
    change = np.zeros(len(texts.data) + 1, dtype=np.int8)
    change[starts] = 1
    change[ends] -= 1
    keep = np.cumsum(change[:-1], dtype=np.int8).astype(bool)
    gaps = starts[1:][owner[1:] == owner[:-1]] - 1
    data = texts.data.copy()
    data[gaps] = 0x20
    keep[gaps] = True
    moved = np.concatenate([[0], np.cumsum(keep)])
    return data[keep], moved[texts.edges], moved[starts]


def strings(data: np.ndarray, edges: np.ndarray, kind: pa.DataType = pa.large_string()) -> pa.Array:
    """An Arrow column whose values lie one after another in `data`."""
    return pa.Array.from_buffers(kind, len(edges) - 1, [None, pa.py_buffer(np.ascontiguousarray(edges, np.int64)), pa.py_buffer(np.ascontiguousarray(data))])


def window_hashes(items: np.ndarray, size: int, step: int = 0xA24BAED4963EE407) -> np.ndarray:
    """A hash of every `size` consecutive items, by its first one (windows may cross texts)."""
    out = np.zeros(max(0, len(items) - size + 1), dtype=np.uint64)
    for k in range(size):
        out *= np.uint64(step)
        out += items[k : k + len(out)]
    return mixed(out)


def owner_of(first: np.ndarray) -> np.ndarray:
    """The text that each word belongs to, from the texts' first words."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def portions(batches: Iterator[pa.RecordBatch], column: str = "text", most_rows: int = PORTION_ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches: a few MB of text, or one longer text."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < batch.num_rows:
            room = (sizes[at - 1] if at else 0) + PORTION_BYTES
            to = min(max(int(np.searchsorted(sizes, room, "right")), at + 1), at + most_rows)
            yield batch.slice(at, to - at)
            at = to
