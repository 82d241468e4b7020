"""Relational databases through Spark's JDBC source.

Executors insert in batches and read in parallel; the Spark driver only sends statements.
`replace_jdbc` fills a table beside the old one and swaps them at the end, so readers see the
old rows until all new ones are there, and a stopped export changes nothing. Parallel reads
cut a numeric key into ranges that hold about equally many rows, however skewed the key is.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# Ranges that one query divides a range of keys into.
SUB_RANGES = 64


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "overwrite",
    batchsize: int = 10000,
    num_partitions: int | None = None,
    options: dict | None = None,
) -> None:
    """Write a DataFrame to a database table, replacing it unless `mode` says otherwise.
    `num_partitions` caps the number of concurrent connections."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batchsize)
    if num_partitions:
        writer = writer.option("numPartitions", num_partitions)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.mode(mode).save()


def _connection(spark: SparkSession, url: str, options: dict | None):
    """A connection of the Spark driver's, for statements that move no rows."""
    properties = spark._jvm.java.util.Properties()
    for key, value in (options or {}).items():
        properties.setProperty(key, str(value))
    return spark._jvm.java.sql.DriverManager.getConnection(url, properties)


def _has_table(connection, table: str) -> bool:
    tables = connection.getMetaData()
    return any(tables.getTables(None, None, name, None).next() for name in {table, table.upper(), table.lower()})


def _renames(url: str, pairs: Sequence[tuple[str, str]]) -> list[str]:
    """Statements that rename tables, in one statement where the database ends its
    transaction after each."""
    if url.startswith(("jdbc:mysql:", "jdbc:mariadb:")):
        return ["RENAME TABLE " + ", ".join(f"{old} TO {new}" for old, new in pairs)]
    verb = "RENAME TABLE {} TO {}" if url.startswith("jdbc:derby:") else "ALTER TABLE {} RENAME TO {}"
    return [verb.format(old, new) for old, new in pairs]


def swap_tables(spark: SparkSession, url: str, table: str, staging: str, options: dict | None = None) -> None:
    """Puts `staging` in the place of `table`, in one transaction."""
    connection = _connection(spark, url, options)
    try:
        connection.setAutoCommit(False)
        previous = f"{table}_OLD"
        statements = [f"DROP TABLE {previous}"] if _has_table(connection, previous) else []
        replaced = _has_table(connection, table)
        statements += _renames(url, [*([(table, previous)] if replaced else []), (staging, table)])
        statements += [f"DROP TABLE {previous}"] if replaced else []
        for statement in statements:
            connection.createStatement().execute(statement)
        connection.commit()
    finally:
        if not connection.isClosed():
            connection.rollback()
            connection.close()


def replace_jdbc(df: DataFrame, url: str, table: str, num_partitions: int | None = None, options: dict | None = None) -> None:
    """Replaces a table's rows all at once. They are written to `<table>_NEW` first, which a
    later run replaces if this one is stopped, and which then takes the table's name."""
    staging = f"{table}_NEW"
    write_jdbc(df, url, staging, num_partitions=num_partitions, options=options)
    swap_tables(df.sparkSession, url, table, staging, options)


def _reader(spark: SparkSession, url: str, options: dict | None):
    reader = spark.read.format("jdbc").option("url", url)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader


def even_ranges(spark: SparkSession, url: str, source: str, column: str, parts: int, options: dict | None = None) -> list[int]:
    """Keys at which to cut a whole-number column into up to `parts` ranges of about equally
    many rows. The database counts rows in ever narrower ranges, until none but a single key
    has over half a part's share; only these counts are fetched."""

    def counted(low: int, high: int) -> list[tuple[int, int, int]]:
        width = (high - low) // SUB_RANGES + 1
        inner = f"SELECT {column} AS k, FLOOR(({column} - {low}) / {width}) AS b FROM {source} WHERE {column} BETWEEN {low} AND {high}"
        found = _reader(spark, url, options).option("query", f"SELECT MIN(k) AS lo, MAX(k) AS hi, COUNT(*) AS n FROM ({inner}) r GROUP BY b")
        return sorted((int(r[0]), int(r[1]), int(r[2])) for r in found.load().collect())

    whole = _reader(spark, url, options).option("query", f"SELECT MIN({column}) AS lo, MAX({column}) AS hi, COUNT({column}) AS n FROM {source}").load().first()
    if not whole[2]:
        return []
    total, ranges = int(whole[2]), [(int(whole[0]), int(whole[1]), int(whole[2]))]
    while any(wide := [low < high and 2 * parts * n > total for low, high, n in ranges]):
        ranges = [piece for r, again in zip(ranges, wide) for piece in (counted(r[0], r[1]) if again else [r])]
    cuts, before = [], 0
    for low, _, n in ranges:
        if before and (2 * before + n) * parts >= 2 * total * (len(cuts) + 1):
            cuts.append(low)
        before += n
    return cuts[: parts - 1]


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str | None = None,
    query: str | None = None,
    partition_column: str | None = None,
    num_partitions: int = 8,
    fetchsize: int = 10000,
    options: dict | None = None,
) -> DataFrame:
    """A database table (or, with `query`, a query result) with its column names. With
    `partition_column`, a whole-number column, up to `num_partitions` tasks read a range of it
    each (see `even_ranges`); rows without a value are in the first."""
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table or query")
    source = table if table is not None else f"({query}) q"
    cuts = even_ranges(spark, url, source, partition_column, num_partitions, options) if partition_column else []
    if not cuts:
        return _reader(spark, url, options).option("fetchsize", fetchsize).option("dbtable", source).load()
    key = partition_column
    ranges = [f"{key} < {cuts[0]} OR {key} IS NULL", *[f"{key} >= {a} AND {key} < {b}" for a, b in zip(cuts, cuts[1:])], f"{key} >= {cuts[-1]}"]
    properties = {k: str(v) for k, v in (options or {}).items()} | {"fetchsize": str(fetchsize)}
    return spark.read.jdbc(url, source, predicates=ranges, properties=properties)
