"""Fetching paged HTTP feeds on the cluster.

Each url is one request, so scale comes from spreading many urls over tasks; a single
response body must fit in one task. Requests run inside `mapInPandas` on executors, and
the result is meant to be stored right away (see `plans.etl_jobs.fetch_loan_pages`):
every action on an unstored fetch, and every task retry, would send the requests again.
`fetch_into_log` stores responses in portions, so that a stopped fetch goes on where it ended.
"""

import datetime
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampType

from ledgerline.sources.tables import ensure_checkpoint_dir

# A task passes responses on in groups of this many, so it never holds a whole batch of bodies.
RESPONSES_HELD = 16

FETCH_SCHEMA = StructType(
    [
        StructField("url", StringType(), True),
        StructField("fetched_at", TimestampType(), True),
        StructField("status_code", IntegerType(), True),
        StructField("body", StringType(), True),
        StructField("error", StringType(), True),
    ]
)


def url_transport(timeout: float = 30.0, encoding: str = "utf-8"):
    """A GET over urllib with a timeout, as a callable url -> (status_code, body, error).
    An HTTP error still has a status and a body; a failure without a response has only
    the error text. It is a closure over standard-library calls only, so executors can
    unpickle it without the package installed."""

    def get(url: str):
        import urllib.error
        import urllib.request

        try:
            with urllib.request.urlopen(url, timeout=timeout) as response:
                return response.status, response.read().decode(encoding, "replace"), None
        except urllib.error.HTTPError as failure:
            body = failure.read().decode(encoding, "replace") if failure.fp else None
            return failure.code, body, None
        except Exception as failure:  # every transport failure is recorded, not raised
            return None, None, f"{type(failure).__name__}: {failure}"

    return get


def fetch_pages(urls: DataFrame, transport=None, partitions: int | None = None) -> DataFrame:
    """GET every distinct url of `urls` (a DataFrame with a `url` column) on the
    executors and return url, fetched_at, status_code, body and error.

    `transport` is any picklable callable url -> (status_code, body, error); it defaults
    to `url_transport()`. `partitions` sets how many tasks share the requests."""
    transport = transport or url_transport()

    def fetch(batches):
        for batch in batches:
            for start in range(0, len(batch), RESPONSES_HELD):
                rows = []
                for url in batch["url"][start : start + RESPONSES_HELD]:
                    status, body, error = transport(url)
                    rows.append((url, datetime.datetime.now(datetime.timezone.utc), status, body, error))
                frame = pd.DataFrame(rows, columns=FETCH_SCHEMA.fieldNames())
                frame["status_code"] = frame["status_code"].astype("Int32")
                yield frame

    distinct = urls.select("url").where(F.col("url").isNotNull()).distinct()
    spread = distinct.repartition(partitions) if partitions else distinct
    return spread.mapInPandas(fetch, FETCH_SCHEMA)


def answered(fetches: DataFrame) -> DataFrame:
    """The responses that asking again would not change: all but transport errors, server
    errors (500 and above), request timeouts (408) and refusals for too many requests (429)."""
    status = F.col("status_code")
    return fetches.where((status < 500) & ~status.isin(408, 429))


def fetch_into_log(
    urls: DataFrame, log: str, transport=None, partitions: int | None = None, portion: int = 20_000
) -> DataFrame:
    """GET every distinct url of `urls` that the fetch log has no answer to yet, and append
    the responses to the log, a folder of Parquet files on shared storage. Returns the newest
    response to each url in the log.

    About `portion` urls at a time are requested and stored. After a stop, the same call sends
    only the requests of the portion under way and those that had no answer (see `answered`)."""
    spark = urls.sparkSession
    spark.createDataFrame([], FETCH_SCHEMA).write.mode("ignore").parquet(log)
    logged = spark.read.schema(FETCH_SCHEMA).parquet(log)
    ensure_checkpoint_dir(spark)
    wanted = urls.select("url").where(F.col("url").isNotNull()).distinct()
    unanswered = wanted.join(answered(logged).select("url"), "url", "left_anti").checkpoint()
    portions = -(-unanswered.count() // portion)
    for number in range(portions):
        part = unanswered.where(F.pmod(F.xxhash64("url"), F.lit(portions)) == number)
        fetch_pages(part, transport, partitions).write.mode("append").parquet(log)
    newest = Window.partitionBy("url").orderBy(F.col("fetched_at").desc())
    logged = spark.read.schema(FETCH_SCHEMA).parquet(log)
    return logged.withColumn("age", F.row_number().over(newest)).where("age = 1").drop("age")


def response_status(fetches: DataFrame) -> DataFrame:
    """Status audit of stored fetches: url, status_code and ok (exactly 200)."""
    return fetches.select(
        "url", "status_code", F.coalesce(F.col("status_code") == 200, F.lit(False)).alias("ok")
    )
