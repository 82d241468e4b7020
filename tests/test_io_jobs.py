"""The registered export, import and fetch jobs: exact round trips through an in-process
database and a fake HTTP transport."""

import datetime
import os
import re
import uuid

from pyspark.sql import functions as F

from ledgerline.functions import money_total_or_zero
from ledgerline.plans import etl_jobs
from ledgerline.plans.landing import branches_from, customers_from, loans_from, transactions_from
from ledgerline.sources import histories
from ledgerline.sources.feeds import read_feed
from ledgerline.sources.load_files import read_load_lines
from ledgerline.sources.tables import read_published
from tests.conftest import assert_same_rows, data_dir, rows_of


def memory_database():
    return f"jdbc:derby:memory:jobs{uuid.uuid4().hex[:8]};create=true"


def test_export_counts_match_the_curated_tables(spark):
    folder = data_dir("sf0.001")
    counts = {r["table_name"]: r["row_count"] for r in etl_jobs.export_tables_jdbc(spark, folder, url=memory_database()).collect()}
    assert counts == {
        "branches": branches_from(spark, folder).count(),
        "transactions": transactions_from(spark, folder).count(),
        "customers": customers_from(spark, folder).count(),
        "loans": loans_from(spark, folder).count(),
    }


def test_jdbc_round_trip_returns_the_branch_table(spark):
    folder = data_dir("odd")
    back = etl_jobs.read_jdbc_table(spark, folder, url=memory_database())
    assert back.columns == branches_from(spark, folder).columns
    assert_same_rows(rows_of(back), rows_of(branches_from(spark, folder)))


def test_export_without_a_database_publishes_the_tables(spark, tmp_path):
    folder = data_dir("sf0.001")
    counts = {r["table_name"]: r["row_count"] for r in etl_jobs.export_tables_jdbc(spark, folder, warehouse=str(tmp_path)).collect()}
    assert counts["loans"] == loans_from(spark, folder).count() == loans_from(spark, str(tmp_path)).count()
    assert_same_rows(rows_of(etl_jobs.read_jdbc_table(spark, folder, warehouse=str(tmp_path))), rows_of(branches_from(spark, folder)))


def test_load_files_give_back_the_tables(spark, tmp_path):
    folder = data_dir("odd")
    etl_jobs.database_load_files(spark, folder, warehouse=str(tmp_path))
    run = next((tmp_path / "load_files").iterdir())
    unescaped = {"\\\\": "\\", "\\t": "\t", "\\n": "\n"}
    value = lambda text: None if text == "\\N" else re.sub(r"\\[\\tn]", lambda m: unescaped[m[0]], text)
    for name, table in (("CUSTOMERS", customers_from(spark, folder)), ("BRANCHES", branches_from(spark, folder)), ("LOANS", loans_from(spark, folder))):
        lines = [r.line for r in read_load_lines(spark, str(run), f"CDW_{name}").collect()]
        written = [tuple(map(value, line.split("\t"))) for line in lines]
        stamp = lambda v: v.strftime("%Y-%m-%d %H:%M:%S.%f") if isinstance(v, datetime.datetime) else v if v is None else str(v)
        assert_same_rows(written, [tuple(map(stamp, r)) for r in table.collect()])
    statements = "".join(r.value + "\n" for r in spark.read.text(f"{run}/_statements").collect())
    assert statements.count("CREATE TABLE CDW_") == 4 and "TRANSACTION_VALUE DOUBLE" in statements


def test_fetch_job_requests_every_distinct_url_once(spark):
    folder = data_dir("sf0.01")

    def fake_transport(url):
        # Made-up response for the test: every page answers with an empty array.
        return 200, "[]", None

    fetched = etl_jobs.fetch_loan_pages(spark, folder, transport=fake_transport)
    urls = read_feed(spark, folder, "loan_feed_pages").select("url").distinct().count()
    assert fetched.count() == urls
    assert fetched.where(F.col("status_code") == 200).count() == urls
    assert fetched.columns == ["url", "fetched_at", "status_code", "body", "error"]


def test_customer_lookups_read_few_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(histories, "LEAST_ROWS", 500)
    folder, root = data_dir("sf0.001"), str(tmp_path)
    tx = transactions_from(spark, folder)
    costs = {r.CUST_SSN: r for r in etl_jobs.publish_customer_histories(spark, folder, root).collect()}
    per_customer = tx.where("CUST_SSN IS NOT NULL").groupBy("CUST_SSN").agg(F.count("*").alias("n"), money_total_or_zero("TRANSACTION_VALUE").alias("total")).collect()
    assert {k: (r.transaction_count, r.total_value) for k, r in costs.items()} == {r.CUST_SSN: (r.n, r.total) for r in per_customer}
    assert all(r.transaction_count <= r.rows_read <= r.transaction_count + 1000 for r in costs.values())
    busiest = max(per_customer, key=lambda r: r.n).CUST_SSN
    assert_same_rows(rows_of(histories.stored_history(spark, root, busiest)), rows_of(tx.where(F.col("CUST_SSN") == busiest)))
    some = tx.where((F.col("CUST_SSN") == busiest) & F.col("TIMEID").between("20170101", "20180630"))
    assert_same_rows(rows_of(histories.stored_history(spark, root, busiest, "20170101", "20180630")), rows_of(some))
    assert histories.stored_history(spark, root, -1).count() == 0


def test_malformed_json_lines_are_set_aside(spark, tmp_path):
    # Made-up branch records for the test: cut off, doubled, in a list, empty, and two good ones.
    lines = ['{"BRANCH_CODE": 1', '{"BRANCH_CODE": 2}{"BRANCH_CODE": 2}', '[{"BRANCH_CODE": 3}]', "", ' {"BRANCH_CODE": 4} ', '{"BRANCH_CODE": "5", "MORE": {"x": 1}}', '{"BRANCH_CODE": 6},{"BRANCH_CODE": 7}']
    (tmp_path / "branch_feed.json").write_text("\n".join(lines))
    for name in ("card_txn_feed", "card_customer_feed"):
        (tmp_path / f"{name}.json").write_text("{}\n{}\n")
    root = str(tmp_path / "warehouse")
    got = sorted(tuple(r) for r in etl_jobs.load_json_with_rejects(spark, str(tmp_path), root).collect())
    assert got == [("branches", 7, 2, 5, 2), ("customers", 2, 2, 0, 2), ("transactions", 2, 2, 0, 1)]
    assert sorted(r.BRANCH_CODE for r in branches_from(spark, root).collect()) == [4, 5]
    rejected = read_published(spark, root, "branches_rejected").collect()
    assert sorted(r.line for r in rejected) == sorted(lines[i] for i in (0, 1, 2, 3, 6)) and all(r.file.endswith("branch_feed.json") for r in rejected)


def test_shared_transactions_of_a_customer_lie_together(spark, scratch):
    import glob
    import uuid

    import pyarrow.parquet as pq

    from ledgerline.plans import etl_jobs

    root = os.path.join(scratch, f"shared-{uuid.uuid4().hex[:8]}")
    etl_jobs.pseudonymised_transactions(spark, data_dir("sf0.001"), root, key="made up for the test")
    files = glob.glob(f"{root}/transactions_shared/**/*.parquet", recursive=True)
    refs = [[r or "" for r in pq.ParquetFile(f).read(["customer_ref"])["customer_ref"].to_pylist()] for f in files]
    assert refs and all(r == sorted(r) for r in refs)
