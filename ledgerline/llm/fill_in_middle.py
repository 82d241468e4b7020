"""Fill-in-the-middle examples: a text cut in three, with its middle moved to the end.

Cuts fall between units, which are runs of ASCII letters and single other characters. Each
text is divided into blocks of a fixed size, and a Fenwick tree over them holds how many
units and characters begin in each. Going down the tree in halving steps finds the block of
a cut, and only that block is then searched. Apart from the text itself, memory follows the
number of blocks.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import Texts, portions, strings

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
BLOCK = 1024
COUNTED_BLOCKS = 1024
IS_LETTER = np.array([b < 128 and chr(b).isalpha() for b in range(256)])


def _beginnings(texts: Texts, start: int, end: int) -> np.ndarray:
    """For each byte of a stretch, whether a unit and whether a character begins there."""
    data = texts.data[start:end]
    character = (data & 0xC0) != 0x80
    letter = IS_LETTER[data]
    inside = letter.copy()
    inside[1:] &= letter[:-1]
    inside[:1] &= start > 0 and IS_LETTER[texts.data[start - 1]]
    first, last = np.searchsorted(texts.edges, [start, end])
    inside[texts.edges[first:last] - start] = False
    return np.stack([character & ~inside, character], axis=1)


class BlockTrees:
    """A Fenwick tree for each text, over its blocks, one tree after another."""

    def __init__(self, texts: Texts):
        self.texts = texts
        self.blocks = -(-np.diff(texts.edges) // BLOCK)
        self.first = np.cumsum(self.blocks) - self.blocks
        place = np.arange(self.blocks.sum()) - np.repeat(self.first, self.blocks)
        self.starts = np.repeat(texts.edges[:-1], self.blocks) + place * BLOCK
        sums = np.zeros((len(place) + 1, 2), dtype=np.int64)
        for at in range(0, len(place), COUNTED_BLOCKS):
            own = self.starts[at : at + COUNTED_BLOCKS]
            end = self.starts[at + len(own)] if at + len(own) < len(place) else len(texts.data)
            sums[at + 1 : at + 1 + len(own)] = np.add.reduceat(_beginnings(texts, own[0], end), own - own[0], axis=0, dtype=np.int64)
        sums = np.cumsum(sums, axis=0)
        reach = (place + 1) & -(place + 1)
        upto = np.arange(1, len(sums))
        self.tree = sums[upto] - sums[upto - reach]
        self.units = sums[self.first + self.blocks, 0] - sums[self.first, 0]

    def cuts(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each text, the byte where its unit of that number begins (its end if there is
        none) and how many characters are before."""
        passed, rest = np.zeros(len(unit), dtype=np.int64), np.stack([unit, np.zeros_like(unit)], axis=1)
        step = 1 << int(self.blocks.max(initial=0)).bit_length()
        while step := step // 2:
            inner = np.flatnonzero(passed + step <= self.blocks)
            node = self.tree[self.first[inner] + passed[inner] + step - 1]
            further = node[:, 0] <= rest[inner, 0]
            passed[inner[further]] += step
            rest[inner[further]] += node[further] * [-1, 1]
        at, characters = self.texts.edges[1:].copy(), rest[:, 1]
        for i in np.flatnonzero(passed < self.blocks):
            start = self.starts[self.first[i] + passed[i]]
            unit_begins, character_begins = _beginnings(self.texts, start, min(start + BLOCK, at[i])).T
            local = np.flatnonzero(unit_begins)[rest[i, 0]]
            at[i] = start + local
            characters[i] += np.count_nonzero(character_begins[:local])
        return at, characters


def _draws(seed: int) -> list[Column]:
    """Four numbers under 2**32 for each doc_id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long").alias(f"draw{k}") for k in range(4)]


def rearranged(docs: DataFrame, plain_percent: int = 10, suffix_first_percent: int = 20, seed: int = 1) -> DataFrame:
    """One row per document: doc_id, n (its units), form, prefix_chars, middle_chars and output.

    The cuts and the form are drawn from a hash of the seed and doc_id, so a repeated run, and
    a repeated row, gives the same. Forms: `psm` is <P>prefix<S>suffix<M>middle; `spm` puts the
    suffix first; `plain` is the text as it was, for the given share of documents, for null
    and empty texts (n is 0) and for texts that have one of the three marks already. Plain
    rows have no prefix_chars and middle_chars. Other columns are ignored.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in portions(batches):
            texts = Texts.of(part["text"])
            draws = [part[f"draw{k}"].to_numpy() for k in range(4)]
            trees = BlockTrees(texts)
            drawn = np.sort([draw % (trees.units + 1) for draw in draws[:2]], axis=0)
            (low, before), (high, upto) = map(trees.cuts, drawn)
            marked = pc.fill_null(pc.match_substring_regex(part["text"], "<[PSM]>"), False).to_numpy(zero_copy_only=False)
            plain = (np.diff(texts.edges) == 0) | marked | (draws[2] % 100 >= 100 - plain_percent)
            suffix_first = draws[3] % 100 < suffix_first_percent
            data, made, edges = texts.data.data, [], np.zeros(len(texts) + 1, dtype=np.int64)
            for i, (a, b, c, d) in enumerate(zip(texts.edges, low, high, texts.edges[1:])):
                prefix, suffix = (PREFIX.encode(), data[a:b]), (SUFFIX.encode(), data[c:d])
                first, second = (suffix, prefix) if suffix_first[i] else (prefix, suffix)
                pieces = [data[a:d]] if plain[i] else [*first, *second, MIDDLE.encode(), data[b:c]]
                made += pieces
                edges[i + 1] = edges[i] + sum(map(len, pieces))
            output = strings(np.frombuffer(b"".join(made), np.uint8), edges).cast(pa.string())
            form = np.where(plain, "plain", np.where(suffix_first, "spm", "psm"))
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(trees.units), pa.array(form), pa.array(before, mask=plain), pa.array(upto - before, mask=plain), output],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
            )

    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *_draws(seed))
    return source.mapInArrow(each, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column) -> Column:
    """The text that a rearranged output was made from."""

    def between(start: str, end: str | None) -> Column:
        after = F.split_part(output, F.lit(start), F.lit(2))
        return F.split_part(after, F.lit(end), F.lit(1)) if end else after

    middle = between(MIDDLE, None)
    return (
        F.when(form == "psm", F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE)))
        .when(form == "spm", F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX)))
        .otherwise(output)
    )
