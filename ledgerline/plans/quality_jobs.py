"""Data-quality reports on the raw feeds, run off a landing folder."""

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import quality as ops
from ledgerline.plans.landing import transactions_from
from ledgerline.sources.feeds import read_feed


def _masters(spark: SparkSession, folder: str):
    return read_feed(spark, folder, "card_customer_feed"), read_feed(spark, folder, "branch_feed")


def validate_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """How many raw transaction rows break each validation rule."""
    return ops.validate_transactions(read_feed(spark, folder, "card_txn_feed"), *_masters(spark, folder))


def duplicate_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction IDs delivered more than once."""
    return ops.duplicate_transactions(read_feed(spark, folder, "card_txn_feed"))


def orphan_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Curated transactions pointing to no known branch or customer."""
    return ops.orphan_transactions(transactions_from(spark, folder), *_masters(spark, folder))


def branch_feed_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per branch record: which cleaning defaults and format problems apply."""
    return ops.branch_feed_quality(read_feed(spark, folder, "branch_feed"))


def late_arrival_delay_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing month: late transaction rows and their delay in days."""
    from ledgerline.streaming.daily_totals import late_arrival_delay_profile as profile

    return profile(read_feed(spark, folder, "card_txn_feed"))
