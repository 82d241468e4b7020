"""Approximate statistics against exact answers, models against their quality bar, and
laws of the analytics jobs."""
from tests.conftest import data_dir, duck_views
from ledgerline.operators.sql import statement


def exact(folder, select):
    con = duck_views(folder)
    shared = statement("ingest_transactions")
    return con.execute(shared.replace("SELECT * FROM tx", select)).fetchall()


def test_delay_profile_counts_every_late_row(spark):
    folder = data_dir("sf0.01")
    con = duck_views(folder)
    truth = dict(
        con.execute(
            statement("late_arrivals").replace(
                "SELECT TRANSACTION_ID, TRANSACTION_DATE, timezone('UTC', LANDED_AT) AS LANDED_AT, delay_days FROM late_rows",
                "SELECT CAST(strftime(timezone('UTC', LANDED_AT), '%Y%m') AS INTEGER), count(*) FROM late_rows GROUP BY 1",
            )
        ).fetchall()
    )
    got = {r["LANDING_MONTH"]: r for r in analytics_jobs_profile(spark, folder).collect()}
    assert {m: r["late_rows"] for m, r in got.items()} == truth
    assert all(r["median_delay_days"] <= r["p90_delay_days"] <= r["max_delay_days"] for r in got.values())
    assert all(r["median_delay_days"] >= 8 for r in got.values())


def analytics_jobs_profile(spark, folder):
    from ledgerline.plans.quality_jobs import late_arrival_delay_profile

    return late_arrival_delay_profile(spark, folder)
