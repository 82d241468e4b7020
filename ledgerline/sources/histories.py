"""Transactions stored by customer, so that a lookup opens few files.

The copy is sorted by customer and cut into files of a bounded number of rows. A small list
says which customers each file holds. A lookup reads that list, then only the files that have
the customer: those of a busy customer, and at most two that it shares with others.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.money import to_money
from ledgerline.schemas import TRANSACTION_COLUMNS, TRANSACTIONS
from ledgerline.sources.tables import new_run_id, publish_tables, read_published

FILE_LIST = "transactions_by_customer"
#: A file holds this many rows, or for large tables this part of all, up to a size that one
#: task reads well.
LEAST_ROWS, PART_OF_ALL, MOST_ROWS = 20_000, 250, 5_000_000


def _path() -> Column:
    return F.col("_metadata.file_path").alias("path")


def write_histories(tx: DataFrame, root: str) -> DataFrame:
    """Stores tx, a published transaction table, once more by customer, and publishes the list
    of its files, by which readers find the newest copy: path, first_ssn and last_ssn (null
    where a file has only rows without a customer) and row_count. Returns the copy."""
    spark = tx.sparkSession
    total = tx.count()
    rows = max(LEAST_ROWS, min(total // PART_OF_ALL, MOST_ROWS))
    target = f"{root.rstrip('/')}/{FILE_LIST}_files/run={new_run_id()}"
    order = ("CUST_SSN", "TRANSACTION_ID")
    sorted_rows = tx.select(*TRANSACTION_COLUMNS).repartitionByRange(total // rows + 1, *order).sortWithinPartitions(*order)
    sorted_rows.write.option("maxRecordsPerFile", rows).parquet(target)
    stored = spark.read.schema(TRANSACTIONS).parquet(target)
    files = stored.groupBy(_path()).agg(
        F.min("CUST_SSN").alias("first_ssn"), F.max("CUST_SSN").alias("last_ssn"), F.count(F.lit(1)).alias("row_count")
    )
    publish_tables(spark, {FILE_LIST: files}, root)
    return stored


def stored_history(spark: SparkSession, root: str, ssn: int, start: str | None = None, end: str | None = None) -> DataFrame:
    """One customer's transactions, from the files that hold them; with `start` and `end`, those
    between two `yyyyMMdd` dates, both included."""
    files = read_published(spark, root, FILE_LIST).where(F.lit(ssn).between(F.col("first_ssn"), F.col("last_ssn")))
    paths = [row["path"] for row in files.select("path").collect()]
    found = spark.read.schema(TRANSACTIONS).parquet(*paths) if paths else spark.createDataFrame([], TRANSACTIONS)
    found = found.where(F.col("CUST_SSN") == ssn)
    return found.where(F.col("TIMEID").between(start, end)) if start and end else found


def lookup_costs(stored: DataFrame) -> DataFrame:
    """stored: a copy as `write_histories` returns it. Per customer: transaction_count,
    total_value, and rows_read, the rows of any customer in the files that a lookup opens."""
    per_file = stored.groupBy(_path(), "CUST_SSN").agg(F.count(F.lit(1)).alias("own"), F.sum(to_money(F.col("TRANSACTION_VALUE"))).alias("value"))
    files = per_file.groupBy("path").agg(F.sum("own").alias("row_count"))
    return (
        per_file.where(F.col("CUST_SSN").isNotNull())
        .join(files, "path")
        .groupBy("CUST_SSN")
        .agg(
            F.sum("own").alias("transaction_count"),
            F.coalesce(F.round(F.sum("value"), 2).cast("double"), F.lit(0.0)).alias("total_value"),
            F.sum("row_count").alias("rows_read"),
        )
    )
