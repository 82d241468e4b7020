"""Transaction lookups, billing runs and branch totals, run off a landing folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import date_key, month_key, whole_number, year_month_of
from ledgerline.operators import transactions as ops
from ledgerline.plans.landing import branches_from, customers_from, transactions_from
from ledgerline.schemas import BILL_REQUESTS
from ledgerline.sources.feeds import read_feed
from ledgerline.sources.tables import ensure_checkpoint_dir, is_warehouse


def in_month(year, month) -> Column:
    """Raw feed rows of one month."""
    return year_month_of(date_key(F.col("YEAR"), F.col("MONTH"), F.col("DAY"))) == month_key(year, month)


def totals_for_branch_state(spark: SparkSession, folder: str, state: str = "ma") -> DataFrame:
    """Number and value of transactions handled by branches in one state."""
    return ops.totals_for_branch_state(transactions_from(spark, folder), branches_from(spark, folder), state)


def totals_for_type(spark: SparkSession, folder: str, transaction_type: str = "grocery") -> DataFrame:
    """Number and value of transactions of one type, ignoring case and accents."""
    return ops.totals_for_type(transactions_from(spark, folder), transaction_type)


def transactions_by_branch_zip(
    spark: SparkSession, folder: str, year=2018, month=3, zip_code=2108
) -> DataFrame:
    """One month's transactions at branches in a ZIP, with branch details, latest day first."""
    return ops.transactions_by_branch_zip(
        transactions_from(spark, folder, in_month(year, month)), branches_from(spark, folder), year, month, zip_code
    )


def transactions_by_customer_zip(
    spark: SparkSession, folder: str, year=2018, month=3, zip_code=2108
) -> DataFrame:
    """One month's transactions by customers living in a ZIP, latest day first."""
    return ops.transactions_by_customer_zip(
        transactions_from(spark, folder, in_month(year, month)), customers_from(spark, folder), year, month, zip_code
    )


def _month_of_transactions(spark: SparkSession, folder: str, year, month) -> DataFrame:
    """The curated transactions of one month, checkpointed to the shared checkpoint
    folder: jobs that read the month twice (lines and per-card totals) then deduplicate
    the raw feed once, and the month's lineage is cut."""
    ensure_checkpoint_dir(spark)
    tx = transactions_from(spark, folder, in_month(year, month))
    return tx.where(F.col("YEAR_MONTH") == month_key(year, month)).checkpoint()


def monthly_bill_lines(spark: SparkSession, folder: str, year=2018, month=12) -> DataFrame:
    """The month's billing run: every card's lines with the card's bill total."""
    return ops.monthly_bill_lines(_month_of_transactions(spark, folder, year, month), year, month)


def first_card(feed: DataFrame):
    """Scalar subquery: the card of the lowest TRANSACTION_ID whose latest version names
    one, as in the curated table. Hash aggregations over the raw feed find that ID and
    its latest landing; the card is then read from that one row."""
    latest = feed.groupBy("TRANSACTION_ID").agg(
        F.max("LANDED_AT").alias("_landed"),
        F.max_by(F.col("CREDIT_CARD_NO").isNotNull(), "LANDED_AT").alias("_has_card"),
    )
    first = (
        latest.where("_has_card")
        .agg(F.struct(F.min("TRANSACTION_ID").alias("id"), F.min_by("_landed", "TRANSACTION_ID").alias("landed")))
        .scalar()
    )
    return (
        feed.where((F.col("TRANSACTION_ID") == first["id"]) & (F.col("LANDED_AT") == first["landed"]))
        .select("CREDIT_CARD_NO")
        .limit(1)
        .scalar()
    )


def _first(spark: SparkSession, folder: str, column: str, of_feed) -> Column:
    """Scalar subquery: the value of the lowest TRANSACTION_ID that has one, from the
    published transactions or, through `of_feed`, from the raw feed."""
    if not is_warehouse(spark, folder):
        return of_feed(read_feed(spark, folder, "card_txn_feed"))
    tx = transactions_from(spark, folder).where(F.col(column).isNotNull())
    return tx.agg(F.min_by(column, "TRANSACTION_ID")).scalar()


def monthly_bill(spark: SparkSession, folder: str, card_no=None, year=2018, month=12) -> DataFrame:
    """One card's bill for one month. Without a `card_no`, the card of the lowest
    transaction ID is billed."""
    card = _first(spark, folder, "CREDIT_CARD_NO", first_card) if card_no is None else card_no
    return ops.monthly_bill(_month_of_transactions(spark, folder, year, month), card, year, month)


def monthly_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction count and bill total for every card and month."""
    return ops.monthly_statements(transactions_from(spark, folder))


def first_customer_ssn(feed: DataFrame):
    """Scalar subquery: the customer of the lowest TRANSACTION_ID whose latest version
    names one, as in the curated table. Taken from the raw feed with a hash aggregation
    (latest landing per ID, partial before the shuffle) instead of re-running the
    curated table's window deduplication."""
    latest = feed.groupBy("TRANSACTION_ID").agg(F.max_by("CUST_SSN", "LANDED_AT").alias("CUST_SSN"))
    ssn = whole_number(F.col("CUST_SSN"), "int")
    return latest.where(ssn.isNotNull()).agg(F.min_by(ssn, "TRANSACTION_ID")).scalar()


def customer_transactions_between(
    spark: SparkSession, folder: str, ssn=None, start: str = "20170101", end: str = "20181231",
    order: str = "newest_first",
) -> DataFrame:
    """One customer's transactions between two inclusive dates, newest first. Without an
    `ssn`, the customer of the lowest transaction ID is used."""
    if ssn is None:
        ssn = F.lit(spark.range(1).select(_first(spark, folder, "CUST_SSN", first_customer_ssn)).first()[0])
    tx = transactions_from(spark, folder, F.col("CUST_SSN") == ssn)
    return ops.customer_transactions_between(tx, ssn, start, end, order)


def zip_month_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions and value for every branch ZIP and month."""
    return ops.zip_month_activity(transactions_from(spark, folder), branches_from(spark, folder))


def state_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions and value for the branches of every state."""
    return ops.state_totals(transactions_from(spark, folder), branches_from(spark, folder))


def branch_monthly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per branch and month: transactions, value and distinct customers."""
    return ops.branch_monthly_totals(transactions_from(spark, folder))


def customer_transactions_by_month(
    spark: SparkSession, folder: str, ssn=None, start: str = "20170101", end: str = "20181231"
) -> DataFrame:
    """One customer's transactions between two inclusive dates, months in ascending
    order and days newest first within a month."""
    return customer_transactions_between(spark, folder, ssn, start, end, order="month_asc_day_desc")


def branch_customer_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Per branch and month: distinct customers and the share living in another state."""
    return ops.branch_customer_reach(
        transactions_from(spark, folder), branches_from(spark, folder), customers_from(spark, folder)
    )


def bill_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Card bills changed by late or corrected transactions after they were issued."""
    return ops.bill_restatements(read_feed(spark, folder, "card_txn_feed"))


def card_monthly_bill_by_number(spark: SparkSession, folder: str, card_no=None, year=None, month=None) -> DataFrame:
    """The lines and total of every requested card bill. With a `card_no`, year and month
    only that bill, as request 1."""
    if card_no is None:
        requests = read_feed(spark, folder, "bill_requests")
    else:
        requests = spark.createDataFrame([(1, str(card_no), int(year), int(month))], BILL_REQUESTS)
    ensure_checkpoint_dir(spark)
    # Read twice, for the totals and for the lines; written down, the feed is deduplicated once.
    lines = ops.requested_lines(transactions_from(spark, folder), requests).checkpoint()
    return ops.card_monthly_bills(lines, requests)


def bill_requests_without_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Requested card bills that have no transactions."""
    return ops.bill_requests_without_lines(transactions_from(spark, folder), read_feed(spark, folder, "bill_requests"))


def card_use_in_several_states(spark: SparkSession, folder: str) -> DataFrame:
    """Cards used on one day in two states or more."""
    return ops.card_use_in_several_states(transactions_from(spark, folder), branches_from(spark, folder))
