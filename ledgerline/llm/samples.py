"""Bounded samples of labelled documents, for models that are fitted in one place."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """At most `most` rows with doc_id, text and the label, which is 0 or 1.

    Labels are taken in the order of a hash of doc_id. A document labelled twice has its
    larger label, and one that is there twice counts twice, within the bound. Rows without a
    doc_id, a text or a label are left out. docs must be stored: rows are found again by their
    place in it, so that no text is exchanged."""
    by_hash = [F.xxhash64("doc_id"), F.col("doc_id")]
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", label).orderBy(*by_hash).limit(most)
    known = known.groupBy("doc_id").agg(F.max(label).alias(label))
    placed = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    rows = placed.where("text is not null").select("doc_id", "row").join(F.broadcast(known), "doc_id")
    chosen = rows.orderBy(*by_hash, "row").limit(most).select("row", label)
    return placed.join(F.broadcast(chosen), "row").select("doc_id", "text", label)
