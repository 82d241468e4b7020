"""Versioned publication of curated tables.

A publish writes every table of a run into its own new folder, then writes the run's
manifest (table name, row count, folder) last. Readers follow the newest manifest, so a
run that fails or is stopped half-way is never visible, several tables of one run
appear together, and a rerun simply publishes a newer version. Nothing is deleted: old
versions stay readable until an operator's retention job removes them.

Tables live under a shared root. On a cluster this is the shared folder named by the
session's `spark.checkpoint.dir` (see `shared_root`), never a machine-local folder.
"""

import datetime
import uuid

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

MANIFEST_SCHEMA = StructType(
    [
        StructField("run_id", StringType(), False),
        StructField("table_name", StringType(), False),
        StructField("row_count", LongType(), False),
        StructField("path", StringType(), False),
    ]
)


def shared_root(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint folder (`spark.checkpoint.dir`).

    Raises when the session names none: a machine-local default would not survive the
    loss of an executor or be visible to other machines."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before publishing tables")
    return "/".join([root.rstrip("/"), *[p.strip("/") for p in parts]])


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder `DataFrame.checkpoint()` writes to: the SparkContext's, or else the
    session's `spark.checkpoint.dir`, registered with the SparkContext. Raises when
    neither is set."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before checkpointing")
    spark.sparkContext.setCheckpointDir(configured)
    return configured


def new_run_id() -> str:
    """A sortable, unique run id: UTC time to the microsecond plus a random suffix."""
    now = datetime.datetime.now(datetime.timezone.utc)
    return now.strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]


def table_path(root: str, name: str, run_id: str) -> str:
    """Folder of one table written by one run."""
    return f"{root.rstrip('/')}/{name}/run={run_id}"


def publish_tables(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    root: str,
    partition_by: dict[str, list[str]] | None = None,
    run_id: str | None = None,
    finish: dict[str, Callable[[DataFrame], DataFrame]] | None = None,
) -> DataFrame:
    """Write each table to `<root>/<name>/run=<run_id>` as Parquet, then commit the run by
    writing its manifest to `<root>/_manifests/run=<run_id>`. Returns the manifest rows
    (table_name, row_count) as read back from storage.

    `partition_by` maps a table name to its partition columns. Every table is
    rebalanced before writing (by its partition columns, if any): adaptive execution
    then sizes the write tasks to the advisory partition size and splits skewed
    partition values, so each partition folder gets a few well-sized files instead of
    one small file per upstream task. `finish` maps a table name to a last step for rows
    that are already where they are written, such as one that makes long values, which
    then need not be exchanged."""
    partition_by = partition_by or {}
    run_id = run_id or new_run_id()
    root = root.rstrip("/")
    entries = []
    for name, df in tables.items():
        path = table_path(root, name, run_id)
        parts = partition_by.get(name, [])
        df = (finish or {}).get(name, lambda rows: rows)(df.hint("rebalance", *parts))
        writer = df.write.mode("errorifexists")
        if parts:
            writer = writer.partitionBy(*parts)
        writer.parquet(path)
        entries.append((run_id, name, spark.read.schema(df.schema).parquet(path).count(), path))
    (
        spark.createDataFrame(entries, MANIFEST_SCHEMA)
        .coalesce(1)
        .write.mode("errorifexists")
        .json(f"{root}/_manifests/run={run_id}")
    )
    return read_manifest(spark, root, run_id)


def read_manifest(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Committed manifest rows under a root, optionally of one run."""
    manifests = spark.read.schema(MANIFEST_SCHEMA).json(f"{root.rstrip('/')}/_manifests/*")
    if run_id is not None:
        manifests = manifests.where(F.col("run_id") == run_id)
    return manifests.select("table_name", "row_count")


def published_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every table published so far: run_id, table_name, row_count and path."""
    if not is_warehouse(spark, root):
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    return spark.read.schema(MANIFEST_SCHEMA).json(f"{root.rstrip('/')}/_manifests/*")


def published_path(spark: SparkSession, root: str, name: str) -> str:
    """Folder of the newest committed version of a table."""
    manifests = spark.read.schema(MANIFEST_SCHEMA).json(f"{root.rstrip('/')}/_manifests/*")
    newest = (
        manifests.where(F.col("table_name") == name)
        .orderBy(F.col("run_id").desc())
        .select("path")
        .limit(1)
        .collect()
    )
    if not newest:
        raise FileNotFoundError(f"no published version of table {name!r} under {root}")
    return newest[0]["path"]


def read_published(spark: SparkSession, root: str, name: str, schema: StructType | None = None) -> DataFrame:
    """The newest committed version of a published table. An empty partitioned table has
    no file to take a schema from and needs `schema`, which also sets the column order."""
    path = published_path(spark, root, name)
    if schema is None:
        return spark.read.parquet(path)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def is_warehouse(spark: SparkSession, folder: str) -> bool:
    """True when a run has published tables under this folder."""
    try:
        spark.read.schema(MANIFEST_SCHEMA).json(f"{folder.rstrip('/')}/_manifests/*")
    except AnalysisException as failure:
        if failure.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True
