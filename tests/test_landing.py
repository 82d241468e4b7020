"""Jobs over every kind of folder: JSON feeds, feeds with corrections, and a warehouse."""

import datetime as dt
import os
import uuid

import pytest
from ledgerline.operators.cleaning import clean_transactions, versions_of_matching
from ledgerline.operators.quality import duplicate_transactions, validate_transactions
from ledgerline.plans import card_jobs, customer_jobs, etl_jobs, report_jobs
from ledgerline.plans.landing import transactions_from
from ledgerline.schemas import BRANCH_FEED, CUSTOMER_FEED, TRANSACTION_FEED
from ledgerline.sources.feeds import read_feed
from tests.conftest import assert_same_rows, data_dir, rows_of

CARD_FEEDS = ("branch_feed", "card_customer_feed", "card_txn_feed")


def new_folder(scratch):
    return os.path.join(scratch, f"folder-{uuid.uuid4().hex[:8]}")


def landed(day):
    return dt.datetime(2018, 5, day)


def corrected_feed(spark):
    """Made-up rows for the test: ID 1 moves into March, ID 2 out of it, ID 3 stays, ID 4
    was never there, and one row has no ID."""
    rows = [
        (1, "c1", 5, 1, 2018, 2, 9, "Gas", 1.0, landed(1)),
        (1, "c1", 5, 1, 2018, 3, 9, "Gas", 1.5, landed(2)),
        (2, "c1", 5, 1, 2018, 3, 7, "Gas", 2.0, landed(1)),
        (2, "c1", 6, 1, 2018, 4, 7, "Gas", 2.5, landed(2)),
        (3, "c2", 6, 1, 2018, 3, 5, "Bills", -3.0, landed(1)),
        (3, "c2", 6, 1, 2018, 3, 5, "Bills", -3.0, landed(1)),
        (4, "c2", 6, 9, 2018, 2, 30, None, None, landed(1)),
        (None, "c2", 7, 1, 2018, 3, 1, "Bills", 5.0, landed(1)),
    ]
    return spark.createDataFrame(rows, TRANSACTION_FEED)


@pytest.mark.parametrize("most", [1, 1000])
def test_narrowed_feed_answers_like_the_whole_one(spark, most):
    narrowed = versions_of_matching(corrected_feed(spark), card_jobs.in_month(2018, 3), most)
    march = clean_transactions(narrowed).where("YEAR_MONTH = 201803")
    assert {(r["TRANSACTION_ID"], r["TRANSACTION_VALUE"]) for r in march.collect()} == {(1, 1.5), (3, -3.0), (None, 5.0)}
    assert narrowed.count() == (8 if most == 1 else 7)


def test_rules_and_duplicates_by_hand(spark):
    feed = corrected_feed(spark)
    customers = spark.createDataFrame([(5,), (6,)], "SSN long").join(spark.createDataFrame([], CUSTOMER_FEED), "SSN", "left")
    branches = spark.createDataFrame([(1,)], "BRANCH_CODE long").join(spark.createDataFrame([], BRANCH_FEED), "BRANCH_CODE", "left")
    assert {r["rule"]: r["failing_rows"] for r in validate_transactions(feed, customers, branches).collect()} == {
        "duplicate_id": 6, "null_date_part": 0, "invalid_date": 1, "null_value": 1, "negative_value": 2, "null_type": 1,
        "null_customer": 0, "unknown_customer": 1, "null_branch": 0, "unknown_branch": 1, "null_card": 0,
    }
    got = {r["TRANSACTION_ID"]: (r["copies"], r["versions"], r["value_changed"]) for r in duplicate_transactions(feed).collect()}
    assert got == {1: (2, 2, True), 2: (2, 2, True), 3: (2, 1, False)}


def test_json_feeds_give_the_tables_of_parquet_feeds(spark, scratch):
    source, folder = data_dir("odd"), new_folder(scratch)
    for name in CARD_FEEDS:
        read_feed(spark, source, name).write.json(f"{folder}/{name}.json")
    assert_same_rows(rows_of(transactions_from(spark, folder)), rows_of(transactions_from(spark, source)))
    assert_same_rows(rows_of(etl_jobs.card_etl_run(spark, folder)), rows_of(etl_jobs.card_etl_run(spark, source)))


def test_json_feed_without_landing_times_and_with_a_cut_line(spark, scratch):
    folder = new_folder(scratch)
    os.makedirs(folder)
    # Made-up feed lines for the test; the last one is cut off on purpose.
    with open(f"{folder}/card_txn_feed.json", "w") as handle:
        handle.write('{"TRANSACTION_ID": 1, "CUST_SSN": "5", "YEAR": 2018, "MONTH": 3, "DAY": 4, "TRANSACTION_VALUE": "7.25"}\n')
        handle.write('{"TRANSACTION_ID": 2, "CUST_SSN": \n')
    rows = transactions_from(spark, folder)
    assert [(r["TRANSACTION_ID"], r["CUST_SSN"], r["TRANSACTION_VALUE"], r["TIMEID"]) for r in rows.collect()] == [(1, 5, 7.25, "20180304")]
    assert read_feed(spark, folder, "card_txn_feed").count() == 1


def test_empty_feed_is_published(spark, scratch):
    folder = new_folder(scratch)
    spark.createDataFrame([], TRANSACTION_FEED).write.parquet(f"{folder}/card_txn_feed.parquet")
    assert etl_jobs.ingest_transactions(spark, folder, new_folder(scratch)).count() == 0


@pytest.mark.parametrize(
    "job",
    [
        card_jobs.transactions_by_branch_zip,
        card_jobs.monthly_bill,
        card_jobs.customer_transactions_between,
        customer_jobs.find_customers_named,
        customer_jobs.find_customer_by_ssn,
        report_jobs.top_customers,
    ],
)
def test_jobs_answer_alike_over_a_warehouse(spark, warehouse, job):
    expected = rows_of(job(spark, data_dir("odd")))
    assert_same_rows(rows_of(job(spark, warehouse)), expected)


@pytest.fixture(scope="module")
def warehouse(spark, scratch):
    root = new_folder(scratch)
    etl_jobs.card_etl_run(spark, data_dir("odd"), root)
    return root
