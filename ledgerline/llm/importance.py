"""Importance resampling towards a target corpus.

Two generative models over hashed word n-grams, one of the target texts and one of all
texts, give every document a log ratio of likelihoods. Adding Gumbel noise to it and taking
the largest draws documents without replacement in proportion to their ratio.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.ngrams import ROWS, word_buckets
from ledgerline.llm.words import Texts, portions, strings
from ledgerline.sources.tables import ensure_checkpoint_dir

BUCKETS = 1 << 14
WORDS = (1, 2)
BINS = 1024


def _buckets(docs: DataFrame) -> DataFrame:
    """doc_id and the buckets of all of the document's n-grams, two bytes each."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in portions(batches):
            texts = Texts.of(part["text"])
            owner, bucket = (np.concatenate(x) for x in zip(*(word_buckets(texts, size, BUCKETS) for size in WORDS)))
            by_text = np.sort(owner * BUCKETS + bucket)
            edges = np.searchsorted(by_text, np.arange(len(texts) + 1) * BUCKETS)
            packed = strings((by_text % BUCKETS).astype(np.uint16).view(np.uint8), 2 * edges, pa.large_binary()).cast(pa.binary())
            yield pa.RecordBatch.from_arrays([part["doc_id"], packed], ["doc_id", "buckets"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(each, "doc_id long, buckets binary")


def _totals(counted: DataFrame) -> np.ndarray:
    """How often each bucket occurs, summed on the executors."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for buckets in batch["buckets"]:
                total += np.bincount(np.frombuffer(buckets.as_buffer(), np.uint16), minlength=BUCKETS)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["bucket", "n"])

    found = counted.select("buckets").mapInArrow(each, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(BUCKETS)
    out[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return out


def log_ratios(docs: DataFrame, target: DataFrame) -> np.ndarray:
    """For each bucket, the log of its share in the target's documents over its share in all.
    Only the buckets of documents are exchanged to meet the target's ids, never their texts."""
    counted = _buckets(docs)
    of_target = counted.join(target.select(F.col("doc_id").cast("long")).hint("shuffle_hash"), "doc_id", "left_semi")
    shares = [(x + 1) / (x.sum() + BUCKETS) for x in (_totals(of_target), _totals(counted))]
    return np.log(shares[0] / shares[1])


def _cut(keys: DataFrame, k: int) -> float:
    """The k-th largest sample_key. Counts in ever narrower bins find it, so no more than
    the counts of one pass come to the driver."""
    low, high = keys.agg(F.min("sample_key"), F.max("sample_key")).first()
    above = 0
    while low < high:
        width = (high - low) / BINS
        place = F.least(F.floor((F.col("sample_key") - low) / width), F.lit(BINS - 1))
        inside = keys.where(F.col("sample_key").between(low, high)).groupBy(place.alias("bin"))
        for row in sorted(inside.agg(F.count(F.lit(1)).alias("n"), F.min("sample_key").alias("low"), F.max("sample_key").alias("high")).collect(), reverse=True):
            if above + row.n >= k:
                low, high = row.low, row.high
                break
            above += row.n
    return low


def resampled(docs: DataFrame, target: DataFrame, share: float = 0.85, seed: int = 42) -> DataFrame:
    """One row per document: doc_id, log_weight, sample_key and kept. The `share` of all
    documents with the largest keys is kept; documents that tie with the last are too.

    docs: doc_id and text; target: the doc_id of every document to draw towards, repeated or
    not. Null and empty texts weigh nothing for or against. The noise comes from a hash of the
    seed and doc_id, or the text where there is none, so a repeated run draws the same, and
    repeated rows are drawn together.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(log_ratios(docs, target))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in portions(batches, most_rows=ROWS):
            texts = Texts.of(part["text"])
            weight = np.zeros(len(texts))
            for size in WORDS:
                owner, bucket = word_buckets(texts, size, BUCKETS)
                weight += np.bincount(owner, shared.value[bucket], minlength=len(texts))
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(weight), part["draw"]], ["doc_id", "log_weight", "draw"])

    draw = F.xxhash64(F.lit(seed), F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")))
    weighed = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), draw.alias("draw")).mapInArrow(each, "doc_id long, log_weight double, draw long")
    uniform = (F.pmod("draw", F.lit(1 << 52)) + 0.5) / float(1 << 52)
    keys = weighed.select("doc_id", "log_weight", (F.col("log_weight") - F.log(-F.log(uniform))).alias("sample_key")).checkpoint()
    k = round(share * keys.count())
    return keys.withColumn("kept", F.col("sample_key") >= _cut(keys, k) if k else F.lit(False))
