"""Transaction lookups: listing order, parameters, laws and physical plans."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerline.functions import month_key
from ledgerline.operators import transactions as ops
from ledgerline.plans import card_jobs
from ledgerline.plans.landing import branches_from, transactions_from
from ledgerline.schemas import TRANSACTIONS
from tests.conftest import data_dir


def tx_rows(spark, rows):
    return spark.createDataFrame(
        [(b, card, ssn, tid, kind, value, timeid, None, int(timeid[:6]) if timeid else None)
         for b, card, ssn, tid, kind, value, timeid in rows],
        TRANSACTIONS,
    )


def test_month_arguments_are_checked():
    assert month_key("2018", "03") == 201803
    for year, month in [(18, 3), (2018, 13), (2018, 0), ("20x8", 3)]:
        with pytest.raises(ValueError):
            month_key(year, month)


def test_between_orders(spark):
    rows = [
        (1, "c", 5, 10, "Gas", 1.0, "20171231"),
        (1, "c", 5, 11, "Gas", 1.0, "20180105"),
        (1, "c", 5, 12, "Gas", 1.0, "20180120"),
        (1, "c", 5, 13, "Gas", 1.0, "20180201"),
        (1, "c", 5, 14, "Gas", 1.0, "20180202"),
        (1, "c", 6, 15, "Gas", 1.0, "20180105"),
    ]
    tx = tx_rows(spark, rows)
    newest = [r["TIMEID"] for r in ops.customer_transactions_between(tx, 5, "20171231", "20180201").collect()]
    assert newest == ["20180201", "20180120", "20180105", "20171231"]
    mixed = ops.customer_transactions_between(tx, 5, "20171231", "20180201", order="month_asc_day_desc")
    assert [r["TIMEID"] for r in mixed.collect()] == ["20171231", "20180120", "20180105", "20180201"]
    assert ops.customer_transactions_between(tx, 5, "20180201", "20171231").count() == 0
    with pytest.raises(ValueError):
        ops.customer_transactions_between(tx, 5, "2017", "20180201")


def test_type_totals_ignore_case_and_accents(spark):
    rows = [
        (1, "c", 5, 1, "Grocery", 1.005, "20180101"),
        (1, "c", 5, 2, "grocery", 2.0, "20180101"),
        (1, "c", 5, 3, "Grocery ", 4.0, "20180101"),
        (1, "c", 5, 4, "GRÖCERY", None, "20180101"),
    ]
    tx = tx_rows(spark, rows)
    for spelling in ["grocery", "GROCERY", "Grocery"]:
        assert ops.totals_for_type(tx, spelling).first() == (3, 3.01)
    for nothing in ["Nope", "x' OR '1'='1"]:
        assert tuple(ops.totals_for_type(tx, nothing).first()) == (0, None)


def test_monthly_bills_add_up_to_all_transactions(spark):
    folder = data_dir("sf0.01")
    tx = transactions_from(spark, folder)
    bills = ops.monthly_statements(tx).agg(F.sum(F.col("bill_total").cast("decimal(20,2)"))).first()[0]
    total = tx.agg(F.sum(F.col("TRANSACTION_VALUE").cast("decimal(20,2)"))).first()[0]
    assert abs(float(bills) - float(total)) < 0.01 * ops.monthly_statements(tx).count()


def test_listings_are_ordered_newest_first(spark):
    rows = card_jobs.transactions_by_branch_zip(spark, data_dir("sf0.01")).collect()
    keys = [(r["TIMEID"], -r["TRANSACTION_ID"]) for r in rows]
    assert keys == sorted(keys, reverse=True)
    bill = card_jobs.monthly_bill_lines(spark, data_dir("sf0.01")).collect()
    assert [(r["CREDIT_CARD_NO"]) for r in bill] == sorted(r["CREDIT_CARD_NO"] for r in bill)


def test_branch_zip_and_customer_zip_differ(spark):
    folder = data_dir("sf0.01")
    by_branch = {r["TRANSACTION_ID"] for r in card_jobs.transactions_by_branch_zip(spark, folder).collect()}
    by_customer = {r["TRANSACTION_ID"] for r in card_jobs.transactions_by_customer_zip(spark, folder).collect()}
    assert by_branch and by_customer and by_branch != by_customer


def test_month_filter_prunes_published_partitions(spark, scratch):
    folder = data_dir("sf0.001")
    path = os.path.join(scratch, "pruning", "transactions")
    transactions_from(spark, folder).write.mode("overwrite").partitionBy("YEAR_MONTH").parquet(path)
    published = spark.read.parquet(path)
    plan = ops.transactions_by_branch_zip(published, branches_from(spark, folder), 2018, 3, 2108)
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(YEAR_MONTH" in text and "(YEAR_MONTH#" in text
    between = ops.customer_transactions_between(published, 5, "20170101", "20181231")._jdf.queryExecution().executedPlan().toString()
    assert "YEAR_MONTH" in between.split("PartitionFilters:")[1].split("]")[0]
    bill = ops.monthly_bill(published, "4000", 2018, 12)._jdf.queryExecution().executedPlan().toString()
    assert all("YEAR_MONTH" in part.split("]")[0] for part in bill.split("PartitionFilters:")[1:])
    assert bill.count("PartitionFilters:") >= 1


def test_top_k_is_planned_as_take_ordered(spark):
    from ledgerline.operators.reports import top_customers

    plan = top_customers(transactions_from(spark, data_dir("sf0.001")))._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_dedup_runs_limit_before_the_shuffle(spark):
    plan = transactions_from(spark, data_dir("sf0.001"))._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_default_customer_and_card_follow_the_latest_version(spark):
    import datetime as dt

    from ledgerline.plans.card_jobs import first_card, first_customer_ssn
    from ledgerline.schemas import TRANSACTION_FEED

    landed = lambda day: dt.datetime(2018, 3, day)
    # Made-up feed rows for the test: ID 1's correction drops its customer and card.
    feed = spark.createDataFrame(
        [
            (1, "4000-old", 101, 1, 2018, 3, 1, "Gas", 1.0, landed(2)),
            (1, None, None, 1, 2018, 3, 1, "Gas", 1.0, landed(9)),
            (2, "4000-two", 202, 1, 2018, 3, 1, "Gas", 2.0, landed(3)),
            (2, "4000-two", 202, 1, 2018, 3, 1, "Gas", 2.0, landed(3)),
            (3, "4000-three", 303, 1, 2018, 3, 1, "Gas", 3.0, landed(4)),
        ],
        TRANSACTION_FEED,
    ).repartition(3)
    one_row = spark.range(1)
    got = one_row.select(first_customer_ssn(feed).alias("ssn"), first_card(feed).alias("card")).first()
    assert (got["ssn"], got["card"]) == (202, "4000-two")
