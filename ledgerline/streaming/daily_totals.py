"""Streaming daily transaction totals with a lateness bound, and the side output of late
rows.

A row is on time when its transaction date is a real date and it lands before that
date's midnight (UTC) plus eight days, i.e. at most seven whole days after the day
ended. That is decided from the row alone, so neither the order of files nor the cuts
between micro-batches change a total. Each transaction counts once, on the date of its
earliest-landed on-time row. Late rows go to a side table by a query of their own, and
daily late counts are read from there.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, LongType, StructField, StructType, TimestampType

from ledgerline.functions import calendar_date, date_key, money_total_or_zero
from ledgerline.streaming.batches import fold, stored_rows, write_batch

# Whole days after a transaction date during which a landing is on time, counted from
# that date's midnight: a row landing before midnight + ON_TIME_DAYS days is on time.
ON_TIME_DAYS = 8
SECONDS_PER_DAY = 86400

# What is kept of on-time rows.
ON_TIME_ROWS = StructType(
    [
        StructField("TRANSACTION_ID", LongType(), True),
        StructField("LANDED_AT", TimestampType(), True),
        StructField("TRANSACTION_DATE", DateType(), True),
        StructField("TRANSACTION_VALUE", DoubleType(), True),
    ]
)

# Rows of the late-arrival side table.
LATE_ROWS = StructType(
    [
        StructField("TRANSACTION_ID", LongType(), True),
        StructField("TRANSACTION_DATE", DateType(), True),
        StructField("LANDED_AT", TimestampType(), True),
        StructField("delay_days", IntegerType(), True),
    ]
)


def _dated(feed: DataFrame) -> DataFrame:
    day = calendar_date(date_key(F.col("YEAR"), F.col("MONTH"), F.col("DAY")))
    midnight = F.timestamp_seconds(F.unix_date(day).cast("bigint") * SECONDS_PER_DAY)
    return feed.select(
        "TRANSACTION_ID",
        "TRANSACTION_VALUE",
        "LANDED_AT",
        day.alias("TRANSACTION_DATE"),
        midnight.alias("event_time"),
    ).where(F.col("TRANSACTION_DATE").isNotNull())


def _is_late(landed: Column, midnight: Column) -> Column:
    deadline_seconds = F.unix_seconds(midnight) + ON_TIME_DAYS * SECONDS_PER_DAY
    return F.unix_seconds(landed) >= deadline_seconds


def late_rows(feed: DataFrame) -> DataFrame:
    """Rows with a real transaction date landing eight or more days after its midnight:
    TRANSACTION_ID, TRANSACTION_DATE, LANDED_AT and the whole days of delay. Stateless,
    so it works on batch and streaming feeds alike."""
    dated = _dated(feed)
    delay = F.floor((F.unix_seconds("LANDED_AT") - F.unix_seconds("event_time")) / SECONDS_PER_DAY).cast("int")
    return dated.where(_is_late(F.col("LANDED_AT"), F.col("event_time"))).select(
        "TRANSACTION_ID", "TRANSACTION_DATE", "LANDED_AT", delay.alias("delay_days")
    )


def read_late_rows(spark: SparkSession, table: str) -> DataFrame:
    """The late-arrival side table (empty when no row has been late yet)."""
    return spark.read.schema(LATE_ROWS).parquet(table)


def first_on_time_versions(feed: DataFrame) -> DataFrame:
    """Per TRANSACTION_ID, its earliest-landed on-time row: date and value."""
    on_time = _dated(feed).where(~_is_late(F.col("LANDED_AT"), F.col("event_time")))
    return _earliest(on_time)


def _earliest(rows: DataFrame) -> DataFrame:
    first = F.min(F.struct("LANDED_AT", "TRANSACTION_DATE", "TRANSACTION_VALUE")).alias("first")
    return rows.groupBy("TRANSACTION_ID").agg(first).select("TRANSACTION_ID", "first.*")


def stream_late_arrivals(feed: DataFrame, table: str, checkpoint: str, trigger: dict | None = None):
    """Start appending the late rows of a streaming feed to the side table `table`
    (Parquet file sink, exactly once through its checkpoint)."""
    return (
        late_rows(feed)
        .writeStream.format("parquet")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def stream_on_time_versions(feed: DataFrame, table: str, checkpoint: str, trigger: dict | None = None):
    """Start keeping the on-time rows of a streaming feed. Every micro-batch writes its
    earliest row of each transaction to `<table>/batch_id=<n>`, and replaces that folder if
    it is replayed. No row waits in memory and none is dropped for its place in the stream,
    so files may arrive in any order."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(first_on_time_versions(batch), table, batch_id)

    return (
        feed.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def current_on_time_versions(spark: SparkSession, table: str) -> DataFrame:
    """The earliest on-time row of every transaction over all micro-batches."""
    return _earliest(stored_rows(spark, table, ON_TIME_ROWS))


def fold_on_time_versions(spark: SparkSession, table: str) -> int:
    """Merge the batches so far, so that one row is stored for a transaction however often it
    was sent. A late file still corrects its date."""
    return fold(spark, table, ON_TIME_ROWS, _earliest)


def daily_totals(on_time: DataFrame, late: DataFrame) -> DataFrame:
    """Per transaction date: on-time transactions (each ID once), their money total and
    the late rows with that date."""
    on_time_days = on_time.groupBy("TRANSACTION_DATE").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        money_total_or_zero("TRANSACTION_VALUE").alias("total_value"),
    )
    late_days = late.groupBy("TRANSACTION_DATE").agg(F.count(F.lit(1)).alias("late_rows"))
    return on_time_days.join(late_days, "TRANSACTION_DATE", "full_outer").select(
        "TRANSACTION_DATE",
        F.coalesce("transaction_count", F.lit(0)).alias("transaction_count"),
        F.coalesce("total_value", F.lit(0.0)).alias("total_value"),
        F.coalesce("late_rows", F.lit(0)).alias("late_rows"),
    )


def late_arrival_delay_profile(feed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Feed punctuality per landing month (`yyyyMM` of LANDED_AT, UTC): late rows, and
    the median, 90th percentile and largest delay in whole days. Percentiles are
    approximate, with a rank error of at most 1/accuracy of the month's late rows."""
    seconds = F.unix_seconds("LANDED_AT")
    landing_day = F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).cast("int"))
    return (
        late_rows(feed)
        .withColumn("LANDING_MONTH", (F.year(landing_day) * 100 + F.month(landing_day)).cast("int"))
        .groupBy("LANDING_MONTH")
        .agg(
            F.count(F.lit(1)).alias("late_rows"),
            F.percentile_approx("delay_days", [0.5, 0.9], accuracy).alias("_q"),
            F.max("delay_days").alias("max_delay_days"),
        )
        .select(
            "LANDING_MONTH",
            "late_rows",
            F.col("_q")[0].alias("median_delay_days"),
            F.col("_q")[1].alias("p90_delay_days"),
            "max_delay_days",
        )
    )
