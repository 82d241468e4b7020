"""The totals behind the card reports, kept current while transactions arrive.

The stream remembers the version of each transaction that counts. When a later one lands, it
gives the old version back with a minus and the new one with a plus, so a correction moves an
amount from one type, customer, branch or month to another. Every micro-batch adds up these
changes for each report and item and appends them; a total is the sum of its changes. Neither
step looks at transactions of earlier batches.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType

from ledgerline.functions.money import to_money
from ledgerline.operators.cleaning import curate_transaction_columns
from ledgerline.streaming.batches import fold, stored_rows, write_batch

PROFITED_TYPE = "Healthcare"
COUNTED = ["TRANSACTION_TYPE", "CUST_SSN", "BRANCH_CODE", "YEAR_MONTH", "TRANSACTION_VALUE"]
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
CHANGES = StructType(
    [
        StructField("report", StringType(), True),
        StructField("item", StringType(), True),
        StructField("transaction_count", LongType(), True),
        StructField("total", DecimalType(38, 8), True),
    ]
)


def version_changes(feed: DataFrame) -> DataFrame:
    """From a stream of the raw feed: sign and the counted columns of every version that
    begins (1) or ends (-1) to count. Re-sends and older versions read late give nothing.

    The stream's state holds the versions of each transaction with the time of the micro-batch
    that brought them. The time is the same when a batch is replayed, so it tells the versions
    of this batch from those before it."""
    batch = F.unix_micros(F.current_timestamp())
    rows = curate_transaction_columns(feed, keep=["LANDED_AT"]).withColumn("batch", batch)
    version = F.struct(F.unix_micros("LANDED_AT").alias("landed"), "batch", *COUNTED)
    known = rows.groupBy("TRANSACTION_ID").agg(F.collect_set(version).alias("versions")).withColumn("batch", batch)
    now = F.array_max("versions")
    before = F.array_max(F.filter("versions", lambda v: v["batch"] != F.col("batch")))
    counts = known.select(now.alias("now"), before.alias("before")).where("before IS NULL OR now.landed > before.landed")
    signed = lambda sign, of: F.struct(F.lit(sign).alias("sign"), *[F.col(f"{of}.{c}").alias(c) for c in COUNTED])
    both = F.array(signed(1, "now"), signed(-1, "before"))
    return counts.select(F.inline(F.when(F.col("before").isNull(), F.array(signed(1, "now"))).otherwise(both)))


def item_changes(changes: DataFrame) -> DataFrame:
    """The change in count and total of every report's items."""

    def item(report: str, column: str, value=None):
        return F.struct(F.lit(report).alias("report"), (F.col(column).cast("string") if value is None else value).alias("item"))

    of_type = F.when(F.col("TRANSACTION_TYPE") == PROFITED_TYPE, F.col("BRANCH_CODE")).cast("string")
    items = F.array(
        item("value_by_type", "TRANSACTION_TYPE"), item("top_customers", "CUST_SSN"), item("top_months", "YEAR_MONTH"), item("top_branches_for_type", "BRANCH_CODE", of_type)
    )
    each = changes.select("sign", (F.col("sign") * F.coalesce(to_money(F.col("TRANSACTION_VALUE")), F.lit(0))).alias("amount"), F.inline(items))
    return _summed(each.where("item IS NOT NULL").select("report", "item", F.col("sign").cast("long").alias("transaction_count"), F.col("amount").alias("total")))


def _summed(rows: DataFrame) -> DataFrame:
    total = F.sum("total").cast("decimal(38,8)").alias("total")
    return rows.groupBy("report", "item").agg(F.sum("transaction_count").alias("transaction_count"), total)


def stream_report_totals(feed: DataFrame, table: str, checkpoint: str, trigger: dict | None = None):
    """Start keeping the totals of a streaming transaction feed in `table`. A replayed batch
    finds the versions that counted before it and replaces its own changes. The state is kept
    on disk unless the session names another store, since it has an entry for every transaction."""
    conf = feed.sparkSession.conf
    writer = (
        version_changes(feed)
        .writeStream.foreachBatch(lambda batch, batch_id: write_batch(item_changes(batch), table, batch_id))
        .outputMode("update")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
    )
    if not conf.get(STATE_STORE).endswith("HDFSBackedStateStoreProvider"):
        return writer.start()
    default = conf.get(STATE_STORE)
    conf.set(STATE_STORE, ON_DISK)
    try:
        return writer.start()
    finally:
        conf.set(STATE_STORE, default)


def report_totals(spark: SparkSession, table: str) -> DataFrame:
    """Every report's items with the transactions that count for them now and their value."""
    totals = _summed(stored_rows(spark, table, CHANGES)).where("transaction_count > 0")
    return totals.select("report", "item", "transaction_count", F.round("total", 2).cast("double").alias("total_value"))


def fold_changes(spark: SparkSession, table: str) -> int:
    """Add up the changes of the batches so far, so that a reader sums a few rows an item."""
    return fold(spark, table, CHANGES, _summed)
