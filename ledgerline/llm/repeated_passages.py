"""Removal of passages that repeat across documents.

A window is `size` consecutive words of one document. Every word covered by a window whose
words also start in a document with a smaller doc_id goes; one copy always stays.

Two exchanges find the repeats without moving every window. The first moves the names that
recompression gives to stretches inside the windows, one name for several neighbouring
windows, and leaves those windows whose name occurs in two documents or more. The second
moves, for these windows only, 96-bit names of the symbols that spell them, and so verifies
that two windows are the same from end to end.

Both exchanges move packed arrays, one row for a portion of text and a bucket of keys. A
portion settles its own repeats first and sends each key on once, so a passage that a third
of all documents share does not fill one bucket.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.recompression import window_keys, window_names
from ledgerline.llm.words import Texts, joined, owner_of, portions, strings

BUCKET_TEXT_BYTES = 16 << 20
PACKED = "bucket int, keys binary, checks binary, docs binary, spans binary"
SPAN = np.dtype([("start", "<u4"), ("count", "<u4")])


def _free_name(df: DataFrame, name: str) -> str:
    while name in df.columns:
        name = "_" + name
    return name


def _settled(keys: np.ndarray, checks: np.ndarray, docs: np.ndarray, earlier: bool) -> tuple[np.ndarray, np.ndarray]:
    """Which entries have a key that occurs in another document (with `earlier`, in one of
    a smaller doc_id), and which belong to the first document of their key."""
    order = np.lexsort((docs, checks, keys))
    k, c, d = keys[order], checks[order], docs[order]
    new = np.concatenate([[True], (k[1:] != k[:-1]) | (c[1:] != c[:-1])])[: len(k)]
    first = np.flatnonzero(new)
    group = np.cumsum(new) - 1
    least = d[first][group]
    most = d[np.append(first[1:], len(k)) - 1][group] if len(k) else d
    found, leads = np.empty(len(k), dtype=bool), np.empty(len(k), dtype=bool)
    found[order] = d > least if earlier else most > least
    leads[order] = d == least
    return found, leads


def _cut(groups: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, list[pa.Array]]:
    """The groups that occur, and each column's values packed by group."""
    order = np.argsort(groups, kind="stable")
    present, edges = np.unique(groups[order], return_index=True)
    edges = np.append(edges, len(order))
    packed = [strings(x[order].view(np.uint8), edges * x.itemsize, pa.large_binary()).cast(pa.binary()) for x in columns]
    return present, packed


def _packed(keys, checks, docs, spans, buckets: int, earlier: bool) -> Iterator[pa.RecordBatch]:
    """What one portion of text sends to the buckets of keys. Rows without keys hold what
    it has found itself, for the bucket of these documents."""
    names = [x.split()[0] for x in PACKED.split(", ")]
    found, leads = _settled(keys, checks, docs, earlier)
    if found.any():
        present, columns = _cut(docs[found] % buckets, docs[found], spans[found])
        none = pa.nulls(len(present), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(present.astype(np.int32)), none, none, *columns], names)
    present, columns = _cut(keys[leads] % np.uint64(buckets), keys[leads], checks[leads], docs[leads], spans[leads])
    yield pa.RecordBatch.from_arrays([pa.array(present.astype(np.int32)), *columns], names)


def _read(table: pa.Table, name: str, kind: str | np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(table[name].to_pylist()), kind)


def _occurrences(packed: DataFrame, buckets: int, earlier: bool) -> DataFrame:
    """One row per document with the spans of windows found to repeat: doc_id, spans."""

    def settle(table: pa.Table) -> pa.Table:
        own = table.filter(table["keys"].is_null()).select(["bucket", "docs", "spans"])
        sent = table.filter(table["keys"].is_valid())
        docs, spans = _read(sent, "docs", "<i8"), _read(sent, "spans", SPAN)
        found, _ = _settled(_read(sent, "keys", "<u8"), _read(sent, "checks", "<u4" if earlier else "u1"), docs, earlier)
        present, columns = _cut(docs[found] % buckets, docs[found], spans[found])
        return pa.concat_tables([own, pa.table([pa.array(present.astype(np.int32)), *columns], ["bucket", "docs", "spans"])])

    def by_document(table: pa.Table) -> pa.Table:
        present, columns = _cut(_read(table, "docs", "<i8"), _read(table, "spans", SPAN))
        return pa.table([pa.array(present), *columns], ["doc_id", "spans"])

    found = packed.groupBy("bucket").applyInArrow(settle, "bucket int, docs binary, spans binary")
    return found.groupBy("bucket").applyInArrow(by_document, "doc_id long, spans binary")


def _first_pass(size: int, buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in portions(batches):
            texts = Texts.of(part["text"])
            starts, keys = window_keys(texts.word_hashes, texts.first, size)
            if not len(starts):
                continue
            owner = owner_of(texts.first)[starts]
            begins = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])]))
            spans = np.empty(len(begins), SPAN)
            spans["start"] = (starts - texts.first[owner])[begins]
            spans["count"] = np.diff(np.append(begins, len(keys)))
            docs = part["doc_id"].to_numpy(zero_copy_only=False)[owner[begins]]
            yield from _packed(keys[begins], np.zeros(len(begins), np.uint8), docs, spans, buckets, earlier=False)

    return each


def _marked(packed: pa.Array, first: np.ndarray, wide: int) -> np.ndarray:
    """Words (of all texts) that the spans of their text name, each widened by `wide`."""
    change = np.zeros(int(first[-1]) + 1, dtype=np.int64)
    rows = np.repeat(np.arange(len(packed)), pc.fill_null(pc.binary_length(packed), 0).to_numpy(zero_copy_only=False) // SPAN.itemsize)
    spans = np.frombuffer(b"".join(x for x in packed.to_pylist() if x), SPAN)
    begin = np.minimum(first[rows] + spans["start"], first[rows + 1])
    end = np.minimum(begin + spans["count"] + wide, first[rows + 1])
    np.add.at(change, begin, 1)
    np.add.at(change, end, -1)
    return np.cumsum(change[:-1]) > 0


def _second_pass(size: int, buckets: int, found: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in portions(batches):
            part = part.filter(part[found].is_valid())
            texts = Texts.of(part["text"])
            windows = np.flatnonzero(_marked(part[found], texts.first, 0))
            if not len(windows):
                continue
            owner = owner_of(texts.first)[windows]
            keys, checks = window_names(texts.word_hashes, texts.first, windows, size)
            spans = np.ones(len(windows), SPAN)
            spans["start"] = windows - texts.first[owner]
            yield from _packed(keys, checks, part["doc_id"].to_numpy(zero_copy_only=False)[owner], spans, buckets, earlier=True)

    return each


def without_repeated_passages(docs: DataFrame, size: int = 13) -> DataFrame:
    """The same rows with the repeated words taken out of `text`, the words that stay
    joined by one space, and two more columns: n_words (before) and n_removed.

    Needs the columns doc_id and text and passes others on (its own two replace columns of
    the same names). Windows are judged on the input, not on what is left. Null texts count
    as empty and come back empty. Rows without a doc_id keep all of their words and take
    none from others. doc_id names a document: rows that repeat one must repeat its text
    and are cleaned alike.
    """
    source = docs.drop("n_words", "n_removed").withColumns({"doc_id": F.col("doc_id").cast("long"), "text": F.coalesce(F.col("text").cast("string"), F.lit(""))})
    texts = source.where("doc_id is not null").select("doc_id", "text")
    size_of_all = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = size_of_all // BUCKET_TEXT_BYTES + 1
    named = _occurrences(texts.mapInArrow(_first_pass(size, buckets), PACKED), buckets, earlier=False)
    found = _free_name(source, "repeats")
    # Both joins take all columns of all rows, so that one exchange of the texts serves both.
    likely = source.join(named.withColumnRenamed("spans", found), "doc_id", "left")
    repeated = _occurrences(likely.mapInArrow(_second_pass(size, buckets, found), PACKED), buckets, earlier=True)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in portions(batches):
            words = Texts.of(part["text"])
            gone = _marked(part[found], words.first, size - 1)
            data, edges, _ = joined(words, ~gone)
            total = np.concatenate([[0], np.cumsum(gone)])
            made = {"text": strings(data, edges).cast(pa.string()), "n_words": pa.array(np.diff(words.first)), "n_removed": pa.array(np.diff(total[words.first]))}
            names = [*columns, "n_words", "n_removed"]
            yield pa.RecordBatch.from_arrays([made[x] if x in made else part[x] for x in names], names)

    columns = source.columns
    schema = source.withColumns({"n_words": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long")}).schema
    return source.join(repeated.withColumnRenamed("spans", found), "doc_id", "left").mapInArrow(clean, schema)
