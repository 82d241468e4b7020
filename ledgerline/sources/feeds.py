"""Raw feed readers.

Feeds are read with declared schemas: no inference pass over the data, unknown fields
are dropped, and Catalyst can push filters and column pruning into the Parquet scan.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from ledgerline.schemas import FEEDS

CORRUPT_COLUMN = "_corrupt_record"


def feed_path(folder: str, name: str, kind: str = "parquet") -> str:
    """Where a feed lives in a landing folder: `<folder>/<name>.parquet` or `.json`."""
    return f"{folder.rstrip('/')}/{name}.{kind}"


def read_feed(spark: SparkSession, folder: str, name: str, schema: StructType | None = None) -> DataFrame:
    """A raw feed from a landing folder with its declared schema: `<name>.parquet`, or
    line-delimited `<name>.json` where there is no Parquet.

    JSON values are cast to the declared types (null where they do not fit), fields that
    the feed lacks are null, and malformed lines are left out."""
    schema = schema or FEEDS[name]
    try:
        return spark.read.schema(schema).parquet(feed_path(folder, name))
    except AnalysisException as failure:
        if failure.getCondition() != "PATH_NOT_FOUND":
            raise
    as_text = StructType([StructField(f.name, StringType(), True) for f in schema.fields])
    rows = spark.read.schema(as_text).option("mode", "DROPMALFORMED").json(feed_path(folder, name, "json"))
    return rows.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def read_json_lines(spark: SparkSession, path: str, schema: StructType, all_text: bool = True) -> DataFrame:
    """Line-delimited JSON with a declared schema, keeping malformed lines for an audit.

    With `all_text` every field is read as text and the cleaning step decides the casts.
    A malformed line yields a row whose fields are null and whose `_corrupt_record`
    holds the line; other rows are unaffected."""
    fields = [StructField(f.name, StringType() if all_text else f.dataType, True) for f in schema.fields]
    return (
        spark.read.schema(StructType([*fields, StructField(CORRUPT_COLUMN, StringType(), True)]))
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
        .json(path)
    )


def without_corrupt(rows: DataFrame) -> DataFrame:
    """The well-formed rows of a JSON read, without the corrupt-record column."""
    return rows.where(F.col(CORRUPT_COLUMN).isNull()).drop(CORRUPT_COLUMN)


def checked_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of line-delimited JSON files as it is: line, file, and loadable, true when
    the line is exactly one JSON object. A cut-off line is not, nor are two objects on one."""
    lines = spark.read.text(path, lineSep="\n").select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("file"))
    alone = F.from_json(F.concat(F.lit("["), F.col("line"), F.lit("]")), ArrayType(StringType(), True))
    return lines.withColumn("loadable", F.coalesce((F.size(alone) == 1) & F.col("line").rlike(r"^\s*\{"), F.lit(False)))


def json_objects(lines: DataFrame, schema: StructType) -> DataFrame:
    """The loadable lines as rows of the declared schema; values that do not fit are null."""
    as_text = StructType([StructField(f.name, StringType(), True) for f in schema.fields])
    rows = lines.where("loadable").select(F.from_json("line", as_text).alias("row"))
    return rows.select(*[F.col(f"row.{f.name}").try_cast(f.dataType).alias(f.name) for f in schema.fields])
