"""Contiguous shards of nearly equal size in bytes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.sources.tables import ensure_checkpoint_dir

ROW_BYTES = 8


def balanced_shards(docs: DataFrame, shards: int = 24) -> DataFrame:
    """One row per document: doc_id, size (UTF-8 bytes of the text plus 8 for the row),
    text_crc32, shard and slot (the rows before it in its shard).

    Documents keep the order of their doc_id. Range partitions are summed, the sums are
    added up over the partitions, and each document's place in all bytes decides its shard:
    the n-th shard takes what lies in the n-th part of all bytes. So shards differ by no
    more than a document, and no task sees more than one partition.

    Needs the columns doc_id and text. Null texts count as empty, rows without a doc_id
    come first, and repeated rows are placed one after another.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    sized = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text) + F.lit(ROW_BYTES)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.monotonically_increasing_id().alias("row"),
    )
    # Written down, so that a partition keeps its rows whatever is computed again.
    dealt = sized.repartitionByRange("doc_id", "row").withColumn("part", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = dealt.groupBy("part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    starts = parts.select(
        "part",
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(Window.partitionBy()).alias("all_bytes"),
    )
    inside = Window.partitionBy("part").orderBy("doc_id", "row").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        dealt.withColumns({"bytes_inside": F.coalesce(F.sum("size").over(inside), F.lit(0)), "rows_inside": F.count(F.lit(1)).over(inside)})
        .join(starts, "part")
        .select(
            "doc_id",
            "size",
            "text_crc32",
            F.expr(f"cast((2 * (bytes_before + bytes_inside) + size) * cast({shards} as decimal(10, 0)) div (2 * all_bytes) as int)").alias("shard"),
            (F.col("rows_before") + F.col("rows_inside")).alias("place"),
        )
    )
    firsts = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(firsts, "shard").select("doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot"))
