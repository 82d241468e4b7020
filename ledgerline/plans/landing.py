"""The curated tables that jobs work on, from either kind of folder.

Over a warehouse, where `card_etl_run` or an ingest job has published them, the newest
published versions are read. Over a landing folder the tables are rebuilt from the raw
feeds, so that every job can also run before anything is published.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerline.operators.cleaning import (
    clean_branches,
    clean_customers,
    clean_transactions,
    load_loan_applications,
    versions_of_matching,
)
from ledgerline.schemas import BRANCHES, CUSTOMERS, LOANS, TRANSACTIONS
from ledgerline.sources.feeds import read_feed
from ledgerline.sources.tables import is_warehouse, read_published


def _curated(spark: SparkSession, folder: str, table: str, schema: StructType, rebuilt: Callable[[], DataFrame]) -> DataFrame:
    if is_warehouse(spark, folder):
        return read_published(spark, folder, table, schema)
    return rebuilt()


def branches_from(spark: SparkSession, folder: str) -> DataFrame:
    return _curated(spark, folder, "branches", BRANCHES, lambda: clean_branches(read_feed(spark, folder, "branch_feed")))


def transactions_from(spark: SparkSession, folder: str, about: Column | None = None) -> DataFrame:
    """All transactions, or at least those with a version that meets `about`, a condition
    on the raw feed's columns. It only saves work: the caller still filters the result."""

    def rebuilt() -> DataFrame:
        feed = read_feed(spark, folder, "card_txn_feed")
        return clean_transactions(feed if about is None else versions_of_matching(feed, about))

    return _curated(spark, folder, "transactions", TRANSACTIONS, rebuilt)


def customers_from(spark: SparkSession, folder: str) -> DataFrame:
    return _curated(spark, folder, "customers", CUSTOMERS, lambda: clean_customers(read_feed(spark, folder, "card_customer_feed")))


def loans_from(spark: SparkSession, folder: str) -> DataFrame:
    return _curated(spark, folder, "loans", LOANS, lambda: load_loan_applications(read_feed(spark, folder, "loan_feed_pages")))
