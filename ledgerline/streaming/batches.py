"""Tables that a stream appends to, one folder for each micro-batch, and folds now and then.

A batch writes `<table>/batch_id=<n>` and touches nothing else, so it costs what it brings,
and a replayed batch replaces its own folder. Readers merge the batches. When there are many,
`fold` merges them once into a published version beside the table, and readers take that and
the few batches after it. Folded batches stay until a retention job removes them.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.sources.tables import is_warehouse, new_run_id, publish_tables, published_path

FOLDED = "folded"


def write_batch(rows: DataFrame, table: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    writer = rows.hint("rebalance", *partition_by).write.mode("overwrite")
    (writer.partitionBy(*partition_by) if partition_by else writer).parquet(f"{table.rstrip('/')}/batch_id={batch_id}")


def _beside(table: str) -> str:
    return f"{table.rstrip('/')}_{FOLDED}"


def stored_rows(spark: SparkSession, table: str, schema: StructType, upto: int | None = None) -> DataFrame:
    """All rows that count: those of the newest folded version and of the batches after it, as
    far as batch `upto` if it is given."""
    names = schema.fieldNames()
    batches = spark.read.schema(schema).parquet(table)
    if upto is not None:
        batches = batches.where(F.col("batch_id") <= upto)
    if not is_warehouse(spark, _beside(table)):
        return batches.select(*names)
    path = published_path(spark, _beside(table), FOLDED)
    last = int(path.rsplit("run=", 1)[1].split("-")[0])
    return spark.read.schema(schema).parquet(path).select(*names).unionAll(batches.where(F.col("batch_id") > last).select(*names))


def fold(spark: SparkSession, table: str, schema: StructType, merge: Callable[[DataFrame], DataFrame], partition_by: Sequence[str] = ()) -> int:
    """Merges all batches but the newest, which may still be replayed, and publishes the
    result. Returns the last batch that it holds, or -1 when there is nothing to fold. It can
    run beside the stream."""
    newest = spark.read.schema(schema).parquet(table).agg(F.max("batch_id")).first()[0]
    if not newest:
        return -1
    last = int(newest) - 1
    merged = merge(stored_rows(spark, table, schema, last))
    publish_tables(spark, {FOLDED: merged}, _beside(table), {FOLDED: list(partition_by)}, f"{last:012d}-{new_run_id()}")
    return last
