"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has a bit set where more than half of the document's word shingles have it
set in their hash. Documents whose fingerprints differ in few bits are linked, and linked
documents form groups.

Pairs are found by deletion variants. For at most d differing bits, the 64 bits are cut
into d + 1 parts, and the parts are taken in twos (a last three makes three overlapping
twos). Some two then differ in at most one bit altogether: if every two of parts had two
differing bits or more, there would be d + 1 in all. So each fingerprint is indexed under
every two with every single bit left out in turn, and only fingerprints that share such a
variant are compared.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components, local_roots
from ledgerline.llm.words import IS_SPACE, PORTION_BYTES, Texts, joined, portions
from ledgerline.sources.tables import ensure_checkpoint_dir

SEED = 42
HASHES_AT_ONCE = 1 << 15


def _bit_totals(texts: Texts, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """For each text, how many of its shingles' hashes have each bit set, and its shingles."""
    data, edges, starts = joined(texts)
    data = (data + ((data >= 65) & (data <= 90)) * np.uint8(32)).tobytes()
    ends = np.append(starts[1:] - 1, len(data))
    ends[texts.first[1:][np.diff(texts.first) > 0] - 1] = edges[1:][np.diff(texts.first) > 0]
    first, n = texts.first[:-1], np.diff(texts.first)
    shingles = np.where(n > 0, np.maximum(n - shingle + 1, 1), 0)
    at = np.concatenate([[0], np.cumsum(shingles)])
    begin = np.arange(at[-1]) + np.repeat(first - at[:-1], shingles)
    last = np.minimum(begin + shingle, np.repeat(texts.first[1:], shingles)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(data[a:b], SEED) for a, b in zip(starts[begin].tolist(), ends[last].tolist())), np.uint64, at[-1])
    totals = np.zeros((len(texts), 64), dtype=np.int64)
    some = np.flatnonzero(shingles)
    for low in range(0, len(hashes), HASHES_AT_ONCE):
        bits = np.unpackbits(hashes[low : low + HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        own = some[np.searchsorted(at[some], low, "right") - 1 : np.searchsorted(at[some], low + len(bits))]
        totals[own] += np.add.reduceat(bits, np.maximum(at[own] - low, 0), axis=0, dtype=np.int64)
    return totals, shingles


def stretches(text: Texts, shingle: int, size: int = PORTION_BYTES) -> Iterator[Texts]:
    """Parts of one long text that together have each of its shingles once: they end with a
    word, and the next begins with the words that its first shingle shares with the last."""
    data, start, least = text.data, 0, size
    while True:
        end = min(start + least, len(data))
        while end < len(data) and not IS_SPACE[data[end]]:
            space = np.flatnonzero(IS_SPACE[data[end : end + size]])
            end = end + int(space[0]) if len(space) else min(end + size, len(data))
        part = Texts(data[start:end], np.array([0, end - start]))
        words = part.words[0]
        if len(words) >= shingle or start == 0 and end == len(data):
            yield part
            start, least = (start + int(words[len(words) - shingle + 1]) if shingle > 1 and len(words) >= shingle else end), size
        else:
            least += size
        if end == len(data):
            return


def fingerprints_of(texts: Texts, shingle: int) -> np.ndarray:
    """One unsigned 64-bit fingerprint per text; zero for a text without a word."""
    parts = stretches(texts, shingle) if len(texts) == 1 else [texts]
    totals, shingles = (sum(x) for x in zip(*(_bit_totals(part, shingle) for part in parts)))
    return np.packbits(2 * totals > shingles[:, None], axis=1, bitorder="little").view(np.uint64)[:, 0]


def fingerprints(docs: DataFrame, shingle: int = 5) -> DataFrame:
    """doc_id and fingerprint (the 64 bits as a long) of every document."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in portions(batches):
            made = fingerprints_of(Texts.of(part["text"]), shingle).view(np.int64)
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(made)], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(each, "doc_id long, fingerprint long")


def variant_masks(most_bits: int) -> list[int]:
    """For each variant, the bits that fingerprints must share to be compared."""
    cuts = [round(64 * k / (most_bits + 1)) for k in range(most_bits + 2)]
    parts = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    if most_bits == 0:
        return parts
    groups = [parts[k : k + 2] for k in range(0, len(parts) - 1, 2)]
    if len(parts) % 2:
        groups[-1] = parts[-3:]
    joined = [a | b for group in groups for a, b in combinations(group, 2)]
    return [segment & ~(1 << bit) for segment in joined for bit in range(64) if segment >> bit & 1]


def _whole_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sorted rows again, cut only where the key changes."""
    kept: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        key, value = (batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 1))
        if not len(key):
            continue
        cut = int(np.searchsorted(key, key[-1]))
        if cut:
            yield tuple(np.concatenate(x) for x in zip(*kept, (key[:cut], value[:cut])))
            kept = []
        elif kept and kept[-1][0][-1] != key[0]:
            yield tuple(np.concatenate(x) for x in zip(*kept))
            kept = []
        kept.append((key[cut:], value[cut:]))
    if kept:
        yield tuple(np.concatenate(x) for x in zip(*kept))


def _links(key: np.ndarray, value: np.ndarray, most_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what is within reach inside each run of equal keys: a star for
    every group, not all of its pairs."""
    a, b = [], []
    at, step = np.arange(len(key) - 1), 1
    while len(at := at[at + step < len(key)]) and len(at := at[key[at] == key[at + step]]):
        near = at[np.bitwise_count((value[at] ^ value[at + step]).view(np.uint64)) <= most_bits]
        a.append(near)
        b.append(near + step)
        step += 1
        if sum(map(len, a)) > 1 << 20:
            a, b = ([x] for x in _star(np.concatenate(a), np.concatenate(b)))
    return _star(np.concatenate(a), np.concatenate(b)) if a else (at, at)


def _star(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    nodes, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    root = local_roots(place[: len(a)], place[len(a) :], len(nodes))
    far = root != np.arange(len(nodes))
    return nodes[far], nodes[root[far]]


def linked_fingerprints(distinct: DataFrame, most_bits: int) -> DataFrame:
    """Columns a and b: links that connect all fingerprints within `most_bits` of each
    other. `distinct` has one column, fingerprint, without repeats."""
    masks = [m - (1 << 64) if m >> 63 else m for m in variant_masks(most_bits)]
    each_mask = F.explode(F.array(*[F.lit(m).cast("long") for m in masks]))
    variants = distinct.select("fingerprint", each_mask.alias("mask")).select(
        F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias("key"), "fingerprint"
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, value in _whole_runs(batches):
            a, b = _links(key, value, most_bits)
            if len(a):
                pairs = np.unique(np.stack([value[a], value[b]], axis=1), axis=0)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return variants.repartition("key").sortWithinPartitions("key").mapInArrow(compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle: int = 5, most_bits: int = 3) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id, the
    smallest doc_id reachable over links between fingerprints that differ in at most
    `most_bits` bits, its own included.

    Needs the columns doc_id and text and ignores others. Null, empty and blank texts
    have fingerprint zero and are linked like any other. A document with fewer words
    than a shingle is one shingle. Rows that repeat are returned as often as they come;
    rows without a doc_id take part in linking but never name a group.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    made = fingerprints(docs, shingle).checkpoint()
    # Copies share a fingerprint: only one of them goes on.
    distinct = made.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    linked = connected_components(linked_fingerprints(distinct.select("fingerprint"), most_bits))
    members = distinct.join(linked, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component")
    )
    named = members.groupBy("component").agg(F.min("least").alias("component_id"))
    groups = members.join(named, "component").select("fingerprint", "component_id").repartition(parts)
    return made.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
