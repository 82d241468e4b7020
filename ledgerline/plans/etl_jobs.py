"""Ingestion and export jobs: curate the raw feeds and publish the curated tables.

Tables are published as new versions under a warehouse root (see
`sources.tables.publish_tables`): by default a folder under the session's shared
checkpoint folder. Each job returns what it wrote, read back from storage.
"""

import os
import secrets
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import customers, quality, reports, transactions
from ledgerline.operators.cleaning import clean_branches, clean_customers, clean_transactions
from ledgerline.plans.landing import branches_from, customers_from, loans_from, transactions_from
from ledgerline.schemas import BRANCHES, CHECKED_TRANSACTION, CUSTOMER_HISTORY, CUSTOMERS, FEEDS, LOANS, SHARED_TRANSACTIONS, TRANSACTIONS
from ledgerline.sources.feeds import checked_json_lines, feed_path, json_objects, read_feed
from ledgerline.sources.histories import lookup_costs, write_histories
from ledgerline.sources.http import FETCH_SCHEMA, fetch_into_log
from ledgerline.sources.jdbc import read_jdbc, replace_jdbc
from ledgerline.sources.load_files import read_load_lines, write_load_files
from ledgerline.sources.tables import new_run_id, publish_tables, published_versions, read_manifest, shared_root, table_path

# Published tables with their schemas and partition columns.
CURATED = {
    "branches": (BRANCHES, []),
    "transactions": (TRANSACTIONS, ["YEAR_MONTH"]),
    "customers": (CUSTOMERS, []),
    "loans": (LOANS, []),
    "transactions_checked": (CHECKED_TRANSACTION, ["quarantined"]),
    "transactions_shared": (SHARED_TRANSACTIONS, ["YEAR_MONTH"]),
}


def warehouse_root(spark: SparkSession, warehouse: str | None = None) -> str:
    """Where curated tables are published: `warehouse`, or a folder under the shared
    checkpoint folder of the session."""
    return warehouse or shared_root(spark, "ledgerline-warehouse")


def _publish(spark: SparkSession, tables: dict[str, DataFrame], warehouse: str | None, finish: dict | None = None) -> tuple[str, str]:
    root = warehouse_root(spark, warehouse)
    run_id = new_run_id()
    partitions = {name: CURATED[name][1] for name in tables if name in CURATED and CURATED[name][1]}
    publish_tables(spark, tables, root, partitions, run_id, finish)
    return root, run_id


def _read_back(spark: SparkSession, root: str, run_id: str, name: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(root, name, run_id))


def ingest_branches(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Clean the branch master file and publish the curated branch table."""
    root, run_id = _publish(spark, {"branches": branches_from(spark, folder)}, warehouse)
    return _read_back(spark, root, run_id, "branches", BRANCHES)


def ingest_transactions(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Keep the latest version of each transaction, derive the date keys and publish the
    curated transaction table partitioned by YEAR_MONTH."""
    root, run_id = _publish(spark, {"transactions": transactions_from(spark, folder)}, warehouse)
    return _read_back(spark, root, run_id, "transactions", TRANSACTIONS)


def ingest_customers(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Normalise the customer master file and publish the curated customer table."""
    root, run_id = _publish(spark, {"customers": customers_from(spark, folder)}, warehouse)
    return _read_back(spark, root, run_id, "customers", CUSTOMERS)


def ingest_loan_applications(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Land the loan API responses as the loan table, one row per application record."""
    root, run_id = _publish(spark, {"loans": loans_from(spark, folder)}, warehouse)
    return _read_back(spark, root, run_id, "loans", LOANS)


def card_etl_run(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Curate and publish branches, transactions and customers as one run; returns the
    rows written per table. The three tables become visible together when the run's
    manifest is written, so a failed or stopped run leaves nothing half-published and a
    rerun publishes a complete new version."""
    tables = {
        "branches": branches_from(spark, folder),
        "transactions": transactions_from(spark, folder),
        "customers": customers_from(spark, folder),
    }
    root, run_id = _publish(spark, tables, warehouse)
    return read_manifest(spark, root, run_id)


def quarantine_transactions(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Split the raw transaction feed into rows fit to load and a quarantine with reasons.
    Publishes both in one pass, as the partitions of one table, and returns the quarantine."""
    checked = quality.checked_transactions(
        read_feed(spark, folder, "card_txn_feed"),
        read_feed(spark, folder, "card_customer_feed"),
        read_feed(spark, folder, "branch_feed"),
    )
    root, run_id = _publish(spark, {"transactions_checked": checked}, warehouse)
    return _read_back(spark, root, run_id, "transactions_checked", CHECKED_TRANSACTION).where("quarantined").drop("quarantined")


def apply_customer_changes(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Apply the batch of accepted customer edits and publish the new customer snapshot
    as a new version (the previous one stays readable)."""
    snapshot = customers.apply_customer_changes(
        customers_from(spark, folder),
        customers.validate_customer_changes(
            read_feed(spark, folder, "card_customer_feed"), read_feed(spark, folder, "customer_edits")
        ),
    )
    root, run_id = _publish(spark, {"customers": snapshot}, warehouse)
    return _read_back(spark, root, run_id, "customers", CUSTOMERS)


def customer_history(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Publish every version of every customer, as the accepted edits made them."""
    checked = customers.validate_customer_changes(
        read_feed(spark, folder, "card_customer_feed"), read_feed(spark, folder, "customer_edits")
    )
    versions = customers.customer_history(customers_from(spark, folder), checked)
    root, run_id = _publish(spark, {"customer_history": versions}, warehouse)
    return _read_back(spark, root, run_id, "customer_history", CUSTOMER_HISTORY)


def pseudonymised_transactions(spark: SparkSession, folder: str, warehouse: str | None = None, key: str | None = None) -> DataFrame:
    """Publish all transactions with references in place of SSNs and card numbers. The
    secret key comes from `key` or the environment variable PSEUDONYM_KEY; a run without
    one makes a new random key, so that its references match no other run's."""
    given = key or os.environ.get("PSEUDONYM_KEY")
    secret = given.encode() if given else secrets.token_bytes(32)

    def shared(tx: DataFrame) -> DataFrame:
        # A customer's rows lie together, so that a file stores a reference once. The order is
        # that of the references: the order of SSNs would tell something about these.
        return transactions.pseudonymised_transactions(tx, secret).sortWithinPartitions("YEAR_MONTH", "customer_ref")

    root, run_id = _publish(spark, {"transactions_shared": transactions_from(spark, folder)}, warehouse, {"transactions_shared": shared})
    return _read_back(spark, root, run_id, "transactions_shared", SHARED_TRANSACTIONS)


def refresh_chart_data(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Publish transactions, customers and loans once, then compute the bars and slices of
    all seven standard charts from the published tables."""
    tables = {
        "transactions": transactions_from(spark, folder),
        "customers": customers_from(spark, folder),
        "loans": loans_from(spark, folder),
    }
    root, run_id = _publish(spark, tables, warehouse)
    return reports.chart_data(*[_read_back(spark, root, run_id, name, CURATED[name][0]) for name in tables])


def fetch_loan_pages(
    spark: SparkSession,
    folder: str,
    warehouse: str | None = None,
    transport=None,
    partitions: int | None = None,
    batch: str | None = None,
) -> DataFrame:
    """GET every page url named in the loan fetch log on the executors and publish the
    responses (url, fetched_at, status_code, body, error), so that later audits and parsing
    reuse them instead of sending the requests again.

    A fetch named by `batch` (a date, say) can be stopped and run again under the same name:
    it then requests only what has no answer yet. Without a name all pages are requested."""
    urls = read_feed(spark, folder, "loan_feed_pages").select("url")
    log = table_path(warehouse_root(spark, warehouse), "loan_fetch_log", batch or new_run_id())
    fetched = fetch_into_log(urls, log, transport, partitions or spark.sparkContext.defaultParallelism)
    root, run_id = _publish(spark, {"loan_fetches": fetched}, warehouse)
    return _read_back(spark, root, run_id, "loan_fetches", FETCH_SCHEMA)


def _all_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {
        "branches": branches_from(spark, folder),
        "transactions": transactions_from(spark, folder),
        "customers": customers_from(spark, folder),
        "loans": loans_from(spark, folder),
    }


def export_tables_jdbc(
    spark: SparkSession, folder: str, url: str | None = None, options: dict | None = None, num_partitions: int = 4, warehouse: str | None = None
) -> DataFrame:
    """Put the curated branch, transaction, customer and loan tables into a database that all
    executors reach; each replaces its older one only when it is complete. Returns the rows of
    every table as counted there. Without a `url` the tables are published as Parquet files
    in the warehouse instead, for a database that reads these."""
    tables = _all_tables(spark, folder)
    if url is None:
        return read_manifest(spark, *_publish(spark, tables, warehouse))
    counts = []
    for name, df in tables.items():
        replace_jdbc(df, url, f"CDW_{name.upper()}", num_partitions, options)
        count = read_jdbc(spark, url, query=f"SELECT COUNT(*) AS ROW_COUNT FROM CDW_{name.upper()}", options=options)
        counts.append(count.select(F.lit(name).alias("table_name"), F.col("ROW_COUNT").cast("bigint").alias("row_count")))
    return reduce(DataFrame.unionByName, counts)


def read_jdbc_table(
    spark: SparkSession, folder: str, url: str | None = None, options: dict | None = None, num_partitions: int = 4, warehouse: str | None = None
) -> DataFrame:
    """Export the curated branch table, then read it back in parallel with its column names:
    from the database at `url` in even ranges of BRANCH_CODE, or without one from the
    warehouse."""
    branches = branches_from(spark, folder)
    if url is None:
        root, run_id = _publish(spark, {"branches": branches}, warehouse)
        return _read_back(spark, root, run_id, "branches", BRANCHES)
    replace_jdbc(branches, url, "CDW_BRANCHES_READ", num_partitions, options)
    return read_jdbc(spark, url, table="CDW_BRANCHES_READ", partition_column="BRANCH_CODE", num_partitions=num_partitions, options=options)


def database_load_files(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Write all four curated tables as files for a database's bulk loader, with the statements
    that create the tables. Every run writes a folder of its own, which replaces the older
    ones for the loader. Returns TRANSACTION_ID and line of every transaction, from the files."""
    tables = _all_tables(spark, folder)
    tables["transactions"] = tables["transactions"].drop("TRANSACTION_DATE", "YEAR_MONTH")
    target = f"{warehouse_root(spark, warehouse)}/load_files/run={new_run_id()}"
    write_load_files({f"CDW_{name.upper()}": table for name, table in tables.items()}, target)
    place = tables["transactions"].columns.index("TRANSACTION_ID")
    lines = read_load_lines(spark, target, "CDW_TRANSACTIONS")
    return lines.select(F.split("line", "\t")[place].cast("bigint").alias("TRANSACTION_ID"), "line")


def publish_customer_histories(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Publish the transactions, and a second copy of them by customer in which one customer's
    history is found without reading everybody's (`sources.histories.stored_history`). Returns
    what each customer's lookup reads."""
    root, run_id = _publish(spark, {"transactions": transactions_from(spark, folder)}, warehouse)
    return lookup_costs(write_histories(_read_back(spark, root, run_id, "transactions", TRANSACTIONS), root))


def load_json_with_rejects(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Load the JSON feeds of a landing folder and set malformed lines aside, unchanged and with
    their file, as the table `<name>_rejected`. Lines are counted in the pass that writes these.
    Returns for each table its lines, those loaded and rejected, and the rows written."""
    cleaners = {
        "branches": ("branch_feed", clean_branches),
        "transactions": ("card_txn_feed", clean_transactions),
        "customers": ("card_customer_feed", clean_customers),
    }
    tables, seen = {}, {}
    for name, (feed, clean) in cleaners.items():
        lines = checked_json_lines(spark, feed_path(folder, feed, "json"))
        seen[name] = Observation(f"{name} lines")
        counted = lines.observe(seen[name], F.count(F.lit(1)).alias("lines"), F.count_if("loadable").alias("loaded"))
        tables[f"{name}_rejected"] = counted.where(~F.col("loadable")).select("file", "line")
        tables[name] = clean(json_objects(lines, FEEDS[feed]))
    root, run_id = _publish(spark, tables, warehouse)
    written = {row["table_name"]: row["row_count"] for row in read_manifest(spark, root, run_id).collect()}
    counts = [(name, (n := seen[name].get)["lines"], n["loaded"], n["lines"] - n["loaded"], written[name]) for name in cleaners]
    return spark.createDataFrame(counts, "table_name string, lines long, loaded long, rejected long, written long")


def erase_customers(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Erase the customers whom the name lookups, read as erasure requests, match to one person.
    Publishes the customers and edits without them, the transactions no longer pointing to
    them, each request's outcome, and `superseded_copies`: the folders of older versions that
    still hold the erased, for the retention job to delete. Returns the transactions."""
    people, edits = customers_from(spark, folder), read_feed(spark, folder, "customer_edits")
    outcome = customers.resolve_customers(people, read_feed(spark, folder, "name_lookups"))
    erased = outcome.where("status = 'matched'").select("SSN").distinct()
    root = warehouse_root(spark, warehouse)
    tables = {
        "transactions": customers.without_customers(transactions_from(spark, folder), people, erased),
        "customers": people.join(erased, "SSN", "left_anti").select(*CUSTOMERS.fieldNames()),
        "customer_edits": edits.join(erased, "SSN", "left_anti").select(*edits.columns),
        # The outcome must not name those who are gone.
        "erasure_requests": outcome.select("REQUEST_ID", "status"),
        "superseded_copies": published_versions(spark, root),
    }
    run_id = _publish(spark, tables, warehouse)[1]
    return _read_back(spark, root, run_id, "transactions", TRANSACTIONS)
