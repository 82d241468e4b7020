"""Laws that tie jobs to each other."""

from ledgerline.operators import reports, transactions
from ledgerline.plans.landing import branches_from, transactions_from
from ledgerline.sources.feeds import read_feed
from ledgerline.streaming.daily_totals import daily_totals, first_on_time_versions, late_rows
from tests.conftest import data_dir


def test_state_totals_equal_the_single_state_job(spark):
    folder = data_dir("odd")
    tx, branches = transactions_from(spark, folder), branches_from(spark, folder)
    for row in transactions.state_totals(tx, branches).where("BRANCH_STATE IS NOT NULL").collect():
        single = transactions.totals_for_branch_state(tx, branches, row["BRANCH_STATE"]).first()
        assert single["transaction_count"] == row["transaction_count"]
        assert (single["total_value"] or 0.0) == row["total_value"]


def test_type_shares_add_up_to_one_hundred(spark):
    shares = [r["share_pct"] for r in reports.value_share_by_type(transactions_from(spark, data_dir("sf0.01"))).collect()]
    assert abs(sum(shares) - 100.0) < 1e-6


def test_late_rows_per_date_match_the_daily_totals(spark):
    feed = read_feed(spark, data_dir("sf0.01"), "card_txn_feed")
    per_date = {}
    for row in late_rows(feed).collect():
        per_date[row["TRANSACTION_DATE"]] = per_date.get(row["TRANSACTION_DATE"], 0) + 1
    days = {r["TRANSACTION_DATE"]: r["late_rows"] for r in daily_totals(first_on_time_versions(feed), late_rows(feed)).collect()}
    assert {d: n for d, n in days.items() if n} == per_date
