"""The production path: publish the curated tables once, then query the published
versions; results equal those computed straight off the landing folder."""

import os
import uuid

from ledgerline.operators import reports, transactions
from ledgerline.plans import card_jobs, etl_jobs, report_jobs
from ledgerline.plans.landing import branches_from, customers_from, transactions_from
from ledgerline.sources.tables import read_manifest, read_published
from tests.conftest import assert_same_rows, data_dir, rows_of


def test_queries_over_published_tables_match_the_landing_folder(spark, scratch):
    folder = data_dir("odd")
    warehouse = os.path.join(scratch, f"warehouse-{uuid.uuid4().hex[:8]}")
    first = {r["table_name"]: r["row_count"] for r in etl_jobs.card_etl_run(spark, folder, warehouse).collect()}
    second = {r["table_name"]: r["row_count"] for r in etl_jobs.card_etl_run(spark, folder, warehouse).collect()}
    assert first == second == {
        "branches": branches_from(spark, folder).count(),
        "transactions": transactions_from(spark, folder).count(),
        "customers": customers_from(spark, folder).count(),
    }
    assert read_manifest(spark, warehouse).count() == 6

    tx = read_published(spark, warehouse, "transactions")
    branches = read_published(spark, warehouse, "branches")
    assert_same_rows(rows_of(tx.select(*transactions_from(spark, folder).columns)), rows_of(transactions_from(spark, folder)))
    assert_same_rows(
        rows_of(transactions.totals_for_branch_state(tx, branches, "ma")),
        rows_of(card_jobs.totals_for_branch_state(spark, folder)),
    )
    assert_same_rows(
        rows_of(transactions.transactions_by_branch_zip(tx, branches, 2018, 3, 2108)),
        rows_of(card_jobs.transactions_by_branch_zip(spark, folder)),
        ordered=True,
    )
    assert_same_rows(rows_of(reports.top_customers(tx)), rows_of(report_jobs.top_customers(spark, folder)), ordered=True)
