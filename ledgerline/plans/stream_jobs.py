"""Streaming jobs run over a landing folder until it is drained.

Each run gets its own output and checkpoint folders under the warehouse root unless
`stream_root` names existing ones; rerunning with the same `stream_root` resumes from
the checkpoints and only processes files that arrived since.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerline.plans.etl_jobs import warehouse_root
from ledgerline.plans.landing import customers_from
from ledgerline.sources.feeds import read_feed
from ledgerline.sources.tables import new_run_id
from ledgerline.streaming import customer_edits, daily_totals, report_totals, transactions
from ledgerline.streaming.sources import feed_stream


def _root(spark: SparkSession, stream_root: str | None) -> str:
    return (stream_root or f"{warehouse_root(spark)}/streams/run={new_run_id()}").rstrip("/")


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_ingest_transactions(
    spark: SparkSession, folder: str, stream_root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Ingest the transaction feed as a stream, upserting by TRANSACTION_ID into the
    curated table partitioned by YEAR_MONTH; returns the curated table."""
    root = _root(spark, stream_root)
    feed = feed_stream(spark, folder, "card_txn_feed", max_files_per_trigger)
    _drain(transactions.stream_ingest_transactions(feed, f"{root}/transactions", f"{root}/_checkpoints/transactions"))
    return transactions.curated_view(spark, f"{root}/transactions")


def late_arrivals(
    spark: SparkSession, folder: str, stream_root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Append late transaction rows to the side table as a stream; returns the table."""
    root = _root(spark, stream_root)
    feed = feed_stream(spark, folder, "card_txn_feed", max_files_per_trigger)
    _drain(daily_totals.stream_late_arrivals(feed, f"{root}/late_arrivals", f"{root}/_checkpoints/late_arrivals"))
    return daily_totals.read_late_rows(spark, f"{root}/late_arrivals")


def stream_daily_totals(
    spark: SparkSession, folder: str, stream_root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Daily totals of on-time transactions with late rows counted separately."""
    root = _root(spark, stream_root)
    feed = feed_stream(spark, folder, "card_txn_feed", max_files_per_trigger)
    _drain(daily_totals.stream_on_time_versions(feed, f"{root}/on_time", f"{root}/_checkpoints/on_time"))
    late = late_arrivals(spark, folder, root, max_files_per_trigger)
    on_time = daily_totals.current_on_time_versions(spark, f"{root}/on_time")
    return daily_totals.daily_totals(on_time, late)


def stream_customer_edits(
    spark: SparkSession, folder: str, stream_root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Validate and apply customer edits as a stream; returns the current customer table."""
    root = _root(spark, stream_root)
    edits = feed_stream(spark, folder, "customer_edits", max_files_per_trigger)
    known = read_feed(spark, folder, "card_customer_feed")
    _drain(customer_edits.stream_customer_edits(edits, known, f"{root}/edit_log", f"{root}/_checkpoints/edit_log"))
    return customer_edits.current_customers(customers_from(spark, folder), f"{root}/edit_log")


def stream_report_totals(
    spark: SparkSession, folder: str, stream_root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep the totals behind the card reports current as transactions arrive; returns every
    report's items with their count and value."""
    root = _root(spark, stream_root)
    feed = feed_stream(spark, folder, "card_txn_feed", max_files_per_trigger)
    _drain(report_totals.stream_report_totals(feed, f"{root}/report_totals", f"{root}/_checkpoints/report_totals"))
    return report_totals.report_totals(spark, f"{root}/report_totals")
