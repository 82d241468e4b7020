"""Continuous ingestion of the transaction feed into the curated table, with upserts.

Each micro-batch is cleaned like the batch ingestion and appended to the live table as a
folder of its own, `batch_id=<n>`, partitioned by YEAR_MONTH. Nothing that an earlier batch
wrote is read or replaced, so a batch costs what it brings, and a stop at any point loses
nothing: the batch is replayed into the same folder. Readers keep the latest landing of each
transaction, so late corrections win and re-sends change nothing.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType, TimestampType

from ledgerline.operators.cleaning import curate_transaction_columns, latest_versions
from ledgerline.schemas import RAW_TRANSACTION_COLUMNS, TRANSACTION_COLUMNS, TRANSACTIONS
from ledgerline.streaming.batches import fold, stored_rows, write_batch

STORED = StructType(TRANSACTIONS.fields + [StructField("LANDED_AT", TimestampType(), True)])


def append_batch(batch: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch of raw feed rows: the latest version of each transaction in
    it, curated, with LANDED_AT."""
    rows = curate_transaction_columns(latest_versions(batch.select(*RAW_TRANSACTION_COLUMNS)), keep=["LANDED_AT"])
    write_batch(rows, table, batch_id, ["YEAR_MONTH"])


def stream_ingest_transactions(feed: DataFrame, table: str, checkpoint: str, trigger: dict | None = None):
    """Start the continuous ingestion of a streaming transaction feed into `table`.

    Progress is checkpointed in `checkpoint`; restarting with the same folders resumes
    where the last committed batch ended. `trigger` is passed to `DataStreamWriter.trigger`
    (default: process what is available, then stop)."""
    return (
        feed.writeStream.foreachBatch(lambda batch, batch_id: append_batch(batch, table, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def curated_view(spark: SparkSession, table: str) -> DataFrame:
    """The live table as the curated transaction table: one row per transaction, its latest
    landing."""
    return latest_versions(stored_rows(spark, table, STORED)).select(*TRANSACTION_COLUMNS)


def fold_batches(spark: SparkSession, table: str) -> int:
    """Merge the batches so far into one version of the live table, so that it reads like a
    fresh one however long the stream has run (see `streaming.batches.fold`)."""
    return fold(spark, table, STORED, latest_versions, ["YEAR_MONTH"])
