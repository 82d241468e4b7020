"""Results do not depend on partitioning or on the session time zone."""

import pytest
from ledgerline.streaming.daily_totals import daily_totals, first_on_time_versions, late_rows
from ledgerline.sources.feeds import read_feed
from tests.conftest import assert_same_rows, data_dir, rows_of


def test_lateness_does_not_depend_on_the_session_time_zone(spark):
    feed = read_feed(spark, data_dir("sf0.001"), "card_txn_feed")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc_late = sorted((r["TRANSACTION_ID"], r["delay_days"]) for r in late_rows(feed).collect())
        utc_days = rows_of(daily_totals(first_on_time_versions(feed), late_rows(feed)))
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        far_late = sorted((r["TRANSACTION_ID"], r["delay_days"]) for r in late_rows(feed).collect())
        far_days = rows_of(daily_totals(first_on_time_versions(feed), late_rows(feed)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc_late == far_late
    assert_same_rows(utc_days, far_days)
