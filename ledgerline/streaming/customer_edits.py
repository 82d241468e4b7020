"""Continuous customer edits.

Each micro-batch of edit requests is validated against the customer master file and appended,
with its status, to an edit log. The customer table is merged when it is read: every cell has
the accepted edit with the largest CHANGE_SEQ, whatever order the edits arrived in. So a batch
costs what it brings, however many edits came before. Folding the log keeps one edit for each
cell that was ever edited, which bounds what a reader has to merge.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ledgerline.operators.customers import apply_customer_changes, validate_customer_changes, winning_edits
from ledgerline.schemas import CUSTOMER_COLUMNS
from ledgerline.streaming.batches import fold, stored_rows, write_batch

EDIT_LOG = StructType(
    [
        StructField("CHANGE_SEQ", LongType(), True),
        StructField("SSN", LongType(), True),
        StructField("COLUMN_NAME", StringType(), True),
        StructField("NEW_VALUE", StringType(), True),
        StructField("status", StringType(), True),
    ]
)


def stream_customer_edits(edits: DataFrame, known_ssns: DataFrame, log: str, checkpoint: str, trigger: dict | None = None):
    """Start validating a stream of edit requests into the edit log."""

    def append(batch: DataFrame, batch_id: int) -> None:
        # Only the master file's customers that the batch names are looked at further.
        named = known_ssns.join(batch.select("SSN").distinct(), "SSN", "left_semi")
        write_batch(validate_customer_changes(named, batch), log, batch_id)

    return (
        edits.writeStream.foreachBatch(append)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def current_customers(customers: DataFrame, log: str) -> DataFrame:
    """The customers as all edits logged so far leave them."""
    return apply_customer_changes(customers, stored_rows(customers.sparkSession, log, EDIT_LOG)).select(*CUSTOMER_COLUMNS)


def fold_edits(spark: SparkSession, log: str) -> int:
    """Merge the log's batches so far into the edit that counts for each cell. Rejected
    requests stay in their batches (see `edit_log`)."""

    def winners(rows: DataFrame) -> DataFrame:
        cells = winning_edits(rows).withColumnRenamed("new_value", "NEW_VALUE")
        return cells.withColumn("status", F.lit("accepted")).select(*EDIT_LOG.fieldNames())

    return fold(spark, log, EDIT_LOG, winners)


def edit_log(spark: SparkSession, log: str) -> DataFrame:
    """Every validated edit request seen so far, with its status and micro-batch."""
    return spark.read.parquet(log)
