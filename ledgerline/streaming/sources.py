"""Streaming readers of landing folders."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ledgerline.schemas import FEEDS

# A backlog of files is read in about this many micro-batches.
BACKLOG_BATCHES = 4


def feed_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A raw feed of a landing folder as a stream, with its declared schema.

    The feed is one file `<name>.parquet`, a folder of part files of that name, or any
    number of files or folders `<name>-*.parquet`. New files are picked up in arrival
    order, `max_files_per_trigger` per micro-batch. Without that number a batch takes a quarter
    of the files that lie there at the start: every batch has a fixed cost, and one batch for
    each file would leave the cluster idle. Raises when nothing has landed yet."""
    pattern = f"{folder.rstrip('/')}/{name}{{.parquet,-*.parquet}}"
    try:
        landed = spark.read.schema(FEEDS[name]).parquet(pattern)
    except AnalysisException as error:
        raise FileNotFoundError(f"no files of the feed {name} in {folder}") from error
    files = max_files_per_trigger or max(1, -(-len(landed.inputFiles()) // BACKLOG_BATCHES))
    return spark.readStream.schema(FEEDS[name]).option("maxFilesPerTrigger", files).parquet(pattern)
