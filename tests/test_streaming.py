"""Streaming jobs: restart from the checkpoint without loss or double counting, and the
same final result whatever the micro-batch boundaries."""

import os
import shutil
import uuid

from pyspark.sql import functions as F

from ledgerline.operators.cleaning import clean_transactions
from ledgerline.operators.customers import apply_customer_changes, validate_customer_changes
from ledgerline.plans import stream_jobs
from ledgerline.plans.landing import customers_from
from ledgerline.sources.feeds import read_feed
from ledgerline.streaming.daily_totals import daily_totals, first_on_time_versions, late_rows
from tests.conftest import data_dir, rows_of, assert_same_rows


def land_in_parts(spark, folder, name, landing, parts, order_column):
    """Copy a feed into `landing` as `parts` files cut by `order_column`, in that order."""
    feed = read_feed(spark, folder, name).withColumn("_order", F.col(order_column).cast("double"))
    bounds = feed.approxQuantile("_order", [i / parts for i in range(1, parts)], 0.0) if parts > 1 else []
    cuts = [None, *bounds, None]
    files = []
    for i in range(parts):
        part = feed
        if cuts[i] is not None:
            part = part.where(F.col("_order") > cuts[i])
        if cuts[i + 1] is not None:
            part = part.where(F.col("_order") <= cuts[i + 1])
        out = os.path.join(landing, f"part{i}")
        part.orderBy(order_column).drop("_order").coalesce(1).write.parquet(out)
        files.append(out)
    return files


def move_in(files, landing, name, upto):
    for i, part in enumerate(files[:upto]):
        target = os.path.join(landing, f"{name}-{i:03d}.parquet")
        if os.path.exists(target):
            continue
        produced = [f for f in os.listdir(part) if f.endswith(".parquet")]
        os.link(os.path.join(part, produced[0]), target)


def test_stream_ingest_resumes_after_stop(spark, scratch):
    source = data_dir("odd")
    landing = os.path.join(scratch, f"landing-{uuid.uuid4().hex[:8]}")
    staging = os.path.join(landing, "_parts")
    files = land_in_parts(spark, source, "card_txn_feed", staging, 4, "LANDED_AT")
    stream_root = os.path.join(scratch, f"stream-{uuid.uuid4().hex[:8]}")
    move_in(files, landing, "card_txn_feed", 2)
    first = stream_jobs.stream_ingest_transactions(spark, landing, stream_root)
    assert first.count() > 0
    move_in(files, landing, "card_txn_feed", 4)
    final = stream_jobs.stream_ingest_transactions(spark, landing, stream_root)
    expected = clean_transactions(read_feed(spark, source, "card_txn_feed"))
    assert_same_rows(rows_of(final), rows_of(expected))


def test_daily_totals_do_not_depend_on_batches(spark, scratch):
    source = data_dir("sf0.001")
    landing = os.path.join(scratch, f"landing-{uuid.uuid4().hex[:8]}")
    files = land_in_parts(spark, source, "card_txn_feed", os.path.join(landing, "_parts"), 3, "LANDED_AT")
    move_in(files, landing, "card_txn_feed", 3)
    streamed = stream_jobs.stream_daily_totals(spark, landing, os.path.join(scratch, f"daily-{uuid.uuid4().hex[:8]}"))
    feed = read_feed(spark, source, "card_txn_feed")
    batch = daily_totals(first_on_time_versions(feed), late_rows(feed))
    assert_same_rows(rows_of(streamed), rows_of(batch))


def test_streamed_edits_equal_batch_edits(spark, scratch):
    source = data_dir("sf0.001")
    landing = os.path.join(scratch, f"landing-{uuid.uuid4().hex[:8]}")
    files = land_in_parts(spark, source, "customer_edits", os.path.join(landing, "_parts"), 3, "CHANGE_SEQ")
    stream_root = os.path.join(scratch, f"edits-{uuid.uuid4().hex[:8]}")
    shutil.copyfile(os.path.join(source, "card_customer_feed.parquet"), os.path.join(landing, "card_customer_feed.parquet"))
    move_in(files, landing, "customer_edits", 1)
    stream_jobs.stream_customer_edits(spark, landing, stream_root)
    move_in(files, landing, "customer_edits", 3)
    streamed = stream_jobs.stream_customer_edits(spark, landing, stream_root)
    batch = apply_customer_changes(
        customers_from(spark, source),
        validate_customer_changes(read_feed(spark, source, "card_customer_feed"), read_feed(spark, source, "customer_edits")),
    )
    assert_same_rows(rows_of(streamed), rows_of(batch))


def test_upsert_moves_corrections_between_months_and_ignores_replays(spark, scratch):
    import datetime as dt

    from ledgerline.schemas import TRANSACTION_FEED
    from ledgerline.streaming.transactions import append_batch, curated_view

    def rows(*items):
        return spark.createDataFrame(
            [(tid, "4000", 101, 1, y, m, d, "Gas", value, dt.datetime.fromisoformat(landed))
             for tid, y, m, d, value, landed in items],
            TRANSACTION_FEED,
        )

    table = os.path.join(scratch, f"live-{uuid.uuid4().hex[:8]}")
    append_batch(rows((1, 2018, 3, 1, 10.0, "2018-03-02 00:00:00"), (2, 2018, 4, 1, 5.0, "2018-04-02 00:00:00")), table, 0)
    correction = rows((1, 2018, 5, 1, 11.0, "2018-06-01 00:00:00"))
    append_batch(correction, table, 1)
    append_batch(correction, table, 1)
    append_batch(rows((2, 2018, 4, 1, 5.0, "2018-04-02 00:00:00"), (1, 2018, 3, 1, 10.0, "2018-03-02 00:00:00")), table, 2)
    got = sorted((r["TRANSACTION_ID"], r["YEAR_MONTH"], r["TRANSACTION_VALUE"]) for r in curated_view(spark, table).collect())
    assert got == [(1, 201805, 11.0), (2, 201804, 5.0)]


def test_daily_totals_with_no_late_rows(spark, scratch):
    import datetime as dt

    from ledgerline.schemas import TRANSACTION_FEED

    landing = os.path.join(scratch, f"landing-{uuid.uuid4().hex[:8]}")
    # Made-up rows for the test: every row lands on time, so the late table stays empty.
    rows = [
        (1, "4000", 101, 1, 2018, 3, 1, "Gas", 5.0, dt.datetime(2018, 3, 2)),
        (1, "4000", 101, 1, 2018, 3, 1, "Gas", 5.5, dt.datetime(2018, 3, 4)),
        (2, "4000", 101, 1, 2018, 3, 2, "Gas", None, dt.datetime(2018, 3, 3)),
    ]
    staging = os.path.join(landing, "_parts", "part0")
    spark.createDataFrame(rows, TRANSACTION_FEED).coalesce(1).write.parquet(staging)
    move_in([staging], landing, "card_txn_feed", 1)
    root = os.path.join(scratch, f"daily-{uuid.uuid4().hex[:8]}")
    assert stream_jobs.late_arrivals(spark, landing, root).count() == 0
    got = sorted(tuple(r) for r in stream_jobs.stream_daily_totals(spark, landing, root).collect())
    assert [(d.day, n, v, late) for d, n, v, late in got] == [(1, 1, 5.0, 0), (2, 1, 0.0, 0)]


def land_rows(spark, landing, files):
    """Write made-up transactions (ID, date, value, landing) as feed files, in this order."""
    import datetime as dt

    from ledgerline.schemas import TRANSACTION_FEED

    for i, rows in enumerate(files):
        staging = os.path.join(landing, "_parts", f"part{i}")
        made = [(tid, "4000", 101, 1, *map(int, day.split("-")), "Gas", value, dt.datetime.fromisoformat(landed)) for tid, day, value, landed in rows]
        spark.createDataFrame(made, TRANSACTION_FEED).coalesce(1).write.parquet(staging)
        move_in([staging], landing, f"card_txn_feed-{i}", 1)


DAYS = [
    [(1, "2018-03-01", 5.0, "2018-03-02"), (2, "2018-03-01", 7.0, "2018-03-03")],
    # The first ID is corrected to another date, and one row comes too late.
    [(1, "2018-03-04", 6.0, "2018-03-05"), (3, "2018-03-01", 9.0, "2018-03-09")],
    [(4, "2018-06-01", 1.0, "2018-06-02")],
]
TOTALS = [("2018-03-01", 2, 12.0, 1), ("2018-06-01", 1, 1.0, 0)]


def daily(spark, landing, scratch):
    rows = stream_jobs.stream_daily_totals(spark, landing, os.path.join(scratch, f"daily-{uuid.uuid4().hex[:8]}")).collect()
    return sorted((str(day), n, total, late) for day, n, total, late in rows)


def test_every_on_time_row_counts_once_in_any_order_of_files(spark, scratch):
    for files in (DAYS, DAYS[::-1]):
        landing = os.path.join(scratch, f"landing-{uuid.uuid4().hex[:8]}")
        land_rows(spark, landing, files)
        assert daily(spark, landing, scratch) == TOTALS


def test_streams_read_a_folder_of_part_files(spark, scratch):
    landing = os.path.join(scratch, f"landing-{uuid.uuid4().hex[:8]}")
    source = read_feed(spark, data_dir("sf0.001"), "card_txn_feed")
    source.repartition(3).write.parquet(os.path.join(landing, "card_txn_feed.parquet"))
    root = os.path.join(scratch, f"stream-{uuid.uuid4().hex[:8]}")
    assert_same_rows(rows_of(stream_jobs.stream_ingest_transactions(spark, landing, root)), rows_of(clean_transactions(source)))
    assert stream_jobs.late_arrivals(spark, landing, root).count() == late_rows(source).count() > 0


def test_a_feed_without_files_is_an_error(spark, scratch):
    import pytest

    with pytest.raises(FileNotFoundError, match="card_txn_feed"):
        stream_jobs.late_arrivals(spark, os.path.join(scratch, "nothing-landed"), os.path.join(scratch, "none"))


def test_kept_totals_follow_corrections_between_batches(spark, scratch):
    from ledgerline.operators import reports
    from ledgerline.streaming import report_totals

    source = data_dir("odd")
    landing, root = (os.path.join(scratch, f"{name}-{uuid.uuid4().hex[:8]}") for name in ("landing", "totals"))
    files = land_in_parts(spark, source, "card_txn_feed", os.path.join(landing, "_parts"), 4, "LANDED_AT")
    # The newest rows come first, so that older versions are read late.
    move_in(files[::-1], landing, "card_txn_feed", 2)
    stream_jobs.stream_report_totals(spark, landing, root)
    assert report_totals.fold_changes(spark, f"{root}/report_totals") == 0
    move_in(files[::-1], landing, "card_txn_feed", 4)
    totals = stream_jobs.stream_report_totals(spark, landing, root).collect()
    tx = clean_transactions(read_feed(spark, source, "card_txn_feed"))
    ranked = sorted(((-r.total_value, int(r.item)) for r in totals if r.report == "top_customers"))[:10]
    assert ranked == [(-r.total_value, r.CUST_SSN) for r in reports.top_customers(tx).collect()]
    assert sum(r.transaction_count for r in totals if r.report == "value_by_type") == tx.where("TRANSACTION_TYPE IS NOT NULL").count()


def test_folded_streams_read_as_before(spark, scratch):
    from ledgerline.streaming import customer_edits, daily_totals, transactions

    source = data_dir("sf0.001")
    landing, root = (os.path.join(scratch, f"{name}-{uuid.uuid4().hex[:8]}") for name in ("landing", "folded"))
    for name, order in (("card_txn_feed", "LANDED_AT"), ("customer_edits", "CHANGE_SEQ")):
        move_in(land_in_parts(spark, source, name, os.path.join(landing, f"_{name}"), 3, order), landing, name, 3)
    shutil.copyfile(os.path.join(source, "card_customer_feed.parquet"), os.path.join(landing, "card_customer_feed.parquet"))
    jobs = (stream_jobs.stream_ingest_transactions, stream_jobs.stream_daily_totals, stream_jobs.stream_customer_edits)
    before = [rows_of(job(spark, landing, root)) for job in jobs]
    assert transactions.fold_batches(spark, f"{root}/transactions") == 1
    assert daily_totals.fold_on_time_versions(spark, f"{root}/on_time") == 1
    assert customer_edits.fold_edits(spark, f"{root}/edit_log") == 1
    for job, rows in zip(jobs, before):
        assert_same_rows(rows_of(job(spark, landing, root)), rows)


def test_kept_totals_take_back_the_version_before_the_batch(spark, scratch):
    landing, root = (os.path.join(scratch, f"{name}-{uuid.uuid4().hex[:8]}") for name in ("landing", "totals"))
    # Made-up rows for the test: the second file holds two corrections, a re-send and an older version.
    first = (1, "2018-03-01", 5.0, "2018-03-02")
    later = [(1, "2018-04-01", 7.0, "2018-03-03"), (1, "2018-05-01", 9.0, "2018-03-04"), first, (1, "2018-06-01", 2.0, "2018-03-01")]
    land_rows(spark, landing, [[first, (2, "2018-03-01", 1.0, "2018-03-02")], later, [later[0], first]])
    totals = stream_jobs.stream_report_totals(spark, landing, root)
    months = {r["item"]: (r["transaction_count"], r["total_value"]) for r in totals.collect() if r["report"] == "top_months"}
    assert months == {"201803": (1, 1.0), "201805": (1, 9.0)}


def test_kept_totals_find_versions_without_python(spark):
    from ledgerline.streaming.report_totals import version_changes
    from ledgerline.streaming.sources import feed_stream

    plan = version_changes(feed_stream(spark, data_dir("sf0.001"), "card_txn_feed"))._jdf.queryExecution().analyzed().toString()
    assert "Aggregate [TRANSACTION_ID" in plan and "Pandas" not in plan


def test_late_rows_of_many_files_are_read_in_few_batches(spark, scratch):
    landing, root = (os.path.join(scratch, f"{name}-{uuid.uuid4().hex[:8]}") for name in ("landing", "backlog"))
    # Made-up rows for the test: one transaction in each file.
    land_rows(spark, landing, [[(i, "2018-03-01", 1.0, "2018-03-02")] for i in range(9)])
    assert stream_jobs.late_arrivals(spark, landing, root).count() == 0
    assert len([f for f in os.listdir(f"{root}/_checkpoints/late_arrivals/commits") if f.isdigit()]) == 3


def test_a_backlog_of_many_files_is_read_in_few_batches(spark, scratch):
    landing, root = (os.path.join(scratch, f"{name}-{uuid.uuid4().hex[:8]}") for name in ("landing", "backlog"))
    # Made-up rows for the test: one transaction in each file.
    land_rows(spark, landing, [[(i, "2018-03-01", 1.0, "2018-03-02")] for i in range(9)])
    assert stream_jobs.stream_ingest_transactions(spark, landing, root).count() == 9
    assert len([f for f in os.listdir(f"{root}/transactions") if f.startswith("batch_id=")]) == 3
