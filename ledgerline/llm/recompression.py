"""Names for stretches of words that come out the same wherever the words are the same.

Recompression shortens a sequence in rounds. A round first gives every run of one repeated
symbol a name, then sorts the symbols into left and right ones by a bit of their hash and
gives every left symbol followed by a right one a name for the pair. Names are hashes of
what they stand for, so all tasks give a pair the same name without asking each other.

What becomes of a symbol depends on it and at most one neighbour, so equal stretches of
words get equal symbols in their interior. `low` and `high` bound the words on which a
symbol depends: it appears wherever those words do.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from ledgerline.llm.words import mixed, owner_of, window_hashes

FAR = 1 << 40
_UNSET = np.uint64(2**64 - 1)


@dataclass
class Symbols:
    name: np.ndarray
    owner: np.ndarray
    words: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def at(self, index: np.ndarray) -> "Symbols":
        return Symbols(*(x[index] for x in (self.name, self.owner, self.words, self.low, self.high)))


def _named_runs(s: Symbols) -> Symbols:
    """A run takes the name of the repeated symbol, whatever its length, so that a window
    which cuts the run still sees the same name. What comes before a run depends on its
    first symbol only, what comes after on its last: hence low and high."""
    new = np.concatenate([[True], (s.name[1:] != s.name[:-1]) | (s.owner[1:] != s.owner[:-1])])
    if new.all():
        return s
    begins = np.flatnonzero(new)
    last = np.append(begins[1:], len(new)) - 1
    low = s.low[last]
    s = s.at(begins)
    s.low = low
    return s


def _named_pairs(s: Symbols, level: int) -> Symbols:
    left = mixed(s.name + np.uint64(level)) >> np.uint64(63) == 0
    together = s.owner[1:] == s.owner[:-1]
    joins = np.flatnonzero(left[:-1] & ~left[1:] & together)
    alone = np.ones(len(left), dtype=bool)
    alone[joins] = alone[joins + 1] = False
    after = np.append(np.where(together, s.high[1:], FAR), FAR)
    before = np.append(-FAR, np.where(together, s.low[:-1], -FAR))
    high = np.where(alone & left, np.maximum(s.high, after), s.high)
    low = np.where(alone & ~left, np.minimum(s.low, before), s.low)
    name, words = s.name.copy(), s.words.copy()
    name[joins] = mixed(s.name[joins] * np.uint64(0x8CB92BA72F3D8DD7) + s.name[joins + 1])
    words[joins] += s.words[joins + 1]
    low[joins] = np.minimum(s.low[joins], s.low[joins + 1])
    high[joins] = np.maximum(s.high[joins], s.high[joins + 1])
    keep = np.ones(len(left), dtype=bool)
    keep[joins + 1] = False
    return Symbols(name, s.owner, words, low, high).at(keep)


def levels_of(words: np.ndarray, first: np.ndarray, levels: int) -> Iterator[Symbols]:
    """The symbols after each round. words: hashes of the words of several texts; first:
    the index of each text's first word."""
    at = np.arange(len(words))
    s = Symbols(words, owner_of(first), np.ones(len(words), dtype=np.int64), at, at + 1)
    for level in range(levels if len(words) else 0):
        s = _named_pairs(_named_runs(s), level)
        yield s


def window_keys(words: np.ndarray, first: np.ndarray, size: int, levels: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """First words and keys of all windows of `size` words that lie within a text.

    Equal windows have equal keys. The key is a symbol inside the window, one of the most
    words, so that windows side by side mostly share it. A window without such a symbol
    has a hash of its words for a key."""
    reach = max(2, size // 2)
    best = np.full(len(words), _UNSET)
    for s in levels_of(words, first, levels):
        s = s.at((s.high - s.low <= reach) & (s.words > 1))
        rank = np.uint64(7) - np.minimum(s.words - 1, 7).astype(np.uint64)
        np.minimum.at(best, s.low, rank << np.uint64(61) | s.name >> np.uint64(3))
    width, want = 1, size - reach + 1
    while width < want:
        step = min(width, want - width)
        best = np.minimum(best, np.append(best[step:], np.full(min(step, len(best)), _UNSET)))
        width += step
    starts = np.arange(len(words))
    starts = starts[starts + size <= np.repeat(first[1:], np.diff(first))]
    keys = best[starts]
    bare = np.flatnonzero(keys == _UNSET)
    if len(bare):
        keys[bare] = window_hashes(words, size)[starts[bare]]
    return starts, keys


def _runs_named(name: np.ndarray, length: np.ndarray) -> np.ndarray:
    return np.where(length == 1, name, mixed(name * np.uint64(0xE7037ED1A0B428DB) + length.astype(np.uint64)))


def window_names(words: np.ndarray, first: np.ndarray, windows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Two names of each window of `size` words, given by its first word: 64 and 32 bits of
    the list of symbols that stand for the window.

    Every round takes from both ends of the window what could belong to a run or a pair that
    goes on outside: the outer runs, then a right symbol in front and a left one at the back.
    All between them is named within the window, hence alike in all its copies. The symbols
    taken, in their order, spell the window: equal windows give the same list and different
    windows do not."""
    name, owner = words, owner_of(first)
    left, right, live = windows.copy(), windows + size, np.arange(len(windows))
    steps = [np.uint64(0xA24BAED4963EE407), np.uint64(0xDB4F0B9175AE2165)]
    lists = [np.zeros(len(windows), dtype=np.uint64) for _ in steps]

    def take(symbols: np.ndarray) -> None:
        for made, step in zip(lists, steps):
            made[live] = made[live] * step + symbols

    level = 0
    while len(live):
        new = np.concatenate([[True], (name[1:] != name[:-1]) | (owner[1:] != owner[:-1]), [True]])
        edges = np.flatnonzero(new)
        run = np.cumsum(new) - 1
        end = np.minimum(edges[run[left] + 1], right)
        take(_runs_named(name[left], end - left))
        begin = np.maximum(edges[run[right - 1]], end)
        take(np.where(begin < right, _runs_named(name[right - 1], right - begin), np.uint64(0)))
        name, owner = _runs_named(name[edges[:-1]], np.diff(edges)), owner[edges[:-1]]
        inside = end < begin
        live, left, right = live[inside], run[end[inside]], run[begin[inside]]

        leads = mixed(name + np.uint64(level)) >> np.uint64(63) == 0
        loose = ~leads[left]
        take(np.where(loose, name[left], np.uint64(0)))
        left = left + loose
        loose = (left < right) & leads[right - 1]
        take(np.where(loose, name[right - 1], np.uint64(0)))
        right = right - loose
        joins = np.flatnonzero(leads[:-1] & ~leads[1:] & (owner[1:] == owner[:-1]))
        keep = np.ones(len(name), dtype=bool)
        keep[joins + 1] = False
        name[joins] = mixed(name[joins] * np.uint64(0x8CB92BA72F3D8DD7) + name[joins + 1])
        place = np.concatenate([[0], np.cumsum(keep)])
        name, owner = name[keep], owner[keep]
        inside = left < right
        live, left, right = live[inside], place[left[inside]], place[right[inside]]
        level += 1
    return mixed(lists[0]), (mixed(lists[1]) >> np.uint64(32)).astype(np.uint32)
