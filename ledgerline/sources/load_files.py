"""Text files for a database's own bulk loader.

One line holds one row: values between tabs, null as `\\N`, and a backslash, tab or line feed
within text as `\\\\`, `\\t` and `\\n`. Executors write all files, so a table of any size reaches
a database that the cluster has no connection to. With every table goes a statement that
creates it anew.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

DATABASE_TYPES = {"int": "INT", "bigint": "BIGINT", "double": "DOUBLE", "string": "TEXT", "date": "DATE", "timestamp": "DATETIME(6)"}


def plain_number(value: Column) -> Column:
    """A double as a plain decimal: no exponent, and no zeros at the end of a fraction."""
    text = value.cast("string")
    digits = F.regexp_replace(F.regexp_extract(text, r"^-?([0-9.]+)E", 1), r"\.0$|\.", "")
    power = F.regexp_extract(text, r"E(-?[0-9]+)$", 1).cast("int")
    whole = F.rpad(digits, power + 1, "0")
    large = F.concat(whole, F.lit("."), F.substring(digits, power + 2, F.length(digits)))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    sign = F.when(text.startswith("-"), "-").otherwise("")
    written = F.when(text.contains("E"), F.concat(sign, F.when(power >= 0, large).otherwise(small))).otherwise(text)
    return F.regexp_replace(written, r"\.0*$|(\.[0-9]*[1-9])0+$", "$1")


def _field(name: str, kind: DataType, zone: str) -> Column:
    value = F.col(name)
    if kind.simpleString() == "double":
        text = plain_number(value)
    elif kind.simpleString() == "timestamp":
        text = F.date_format(F.to_utc_timestamp(value, zone), "yyyy-MM-dd HH:mm:ss.SSSSSS")
    elif kind.simpleString() == "string":
        text = F.replace(F.replace(F.replace(value, F.lit("\\"), F.lit("\\\\")), F.lit("\t"), F.lit("\\t")), F.lit("\n"), F.lit("\\n"))
    else:
        text = value.cast("string")
    return F.coalesce(text, F.lit("\\N"))


def load_lines(table: DataFrame) -> DataFrame:
    """Every row as one line of a load file."""
    zone = table.sparkSession.conf.get("spark.sql.session.timeZone")
    return table.select(F.concat_ws("\t", *[_field(f.name, f.dataType, zone) for f in table.schema.fields]).alias("line"))


def creating_statement(name: str, table: DataFrame) -> str:
    """Statements that drop a table of that name and create it with these columns."""
    columns = ", ".join(f"{f.name} {DATABASE_TYPES[f.dataType.simpleString()]}" for f in table.schema.fields)
    return f"DROP TABLE IF EXISTS {name};\nCREATE TABLE {name} ({columns});"


def write_load_files(tables: dict[str, DataFrame], folder: str) -> None:
    """Writes `<folder>/<table>/` and, when all are there, `<folder>/_statements/`, so a folder
    with statements is complete. The folder must be new."""
    for name, table in tables.items():
        load_lines(table).write.text(f"{folder}/{name}", lineSep="\n")
    spark = next(iter(tables.values())).sparkSession
    statements = [(creating_statement(name, table),) for name, table in tables.items()]
    spark.createDataFrame(statements, "statement string").coalesce(1).write.text(f"{folder}/_statements", lineSep="\n")


def read_load_lines(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The lines of one table's load files."""
    return spark.read.text(f"{folder}/{table}", lineSep="\n").withColumnRenamed("value", "line")
