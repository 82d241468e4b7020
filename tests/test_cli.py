"""The command line runs any (spark, folder) job by name."""

import os
import uuid

from ledgerline.cli import jobs, main
from tests.conftest import data_dir


def test_every_plan_job_is_listed():
    names = jobs()
    assert {"top_customers", "card_etl_run", "stream_daily_totals", "monthly_bill_lines"} <= set(names)
    assert "warehouse_root" not in names and "first_customer_ssn" not in names


def test_runs_a_job_with_parameters_to_a_file(spark, scratch):
    out = os.path.join(scratch, f"cli-{uuid.uuid4().hex[:8]}")
    main(["top_customers", data_dir("sf0.001"), "--param", "k=3", "--output", out, "--format", "json"])
    rows = spark.read.json(out).collect()
    assert sorted(r["rank"] for r in rows) == [1, 2, 3]


def test_shows_the_result_without_an_output(spark, capsys):
    main(["type_coverage", data_dir("sf0.001"), "--show", "5"])
    printed = capsys.readouterr().out
    assert "transaction_count" in printed and "branch_count" in printed
