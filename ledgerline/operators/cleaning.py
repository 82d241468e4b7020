"""Cleaning: raw feeds into the curated branch, transaction, customer and loan tables.

Each cleaner is a single projection over its feed (plus, for transactions, one shuffle
on TRANSACTION_ID to keep the latest version of a re-sent or corrected row), so Catalyst
collapses it into the scan and prunes unused raw columns.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from ledgerline.functions import (
    area_code,
    branch_phone,
    calendar_date,
    customer_phone,
    date_key,
    name_case,
    street_address,
    whole_number,
    year_month_of,
)
from ledgerline.functions.text import AREA_CODES
from ledgerline.schemas import LOANS, RAW_TRANSACTION_COLUMNS

# Branch ZIP used when the feed has none.
DEFAULT_BRANCH_ZIP = 99999


def instant(text: Column) -> Column:
    """ISO-8601 text read as a timestamp, applying its offset; null when unparsable. Text
    without a date is unparsable too: a cast alone would put a bare time on today's date."""
    return F.when(text.rlike(r"^\s*[+-]?\d{4,}-\d"), text.try_cast("timestamp"))


def clean_branches(branch_feed: DataFrame) -> DataFrame:
    """The curated branch table: one row per feed row, nothing deduplicated.

    BRANCH_ZIP defaults to 99999 only when the raw value is null; text that is not a
    whole number (`n/a`, ZIP+4) becomes null. The phone is reformatted as
    `(XXX)XXX-XXXX` from raw character positions without a length check."""
    zip_raw = F.col("BRANCH_ZIP")
    return branch_feed.select(
        F.col("BRANCH_CITY"),
        whole_number(F.col("BRANCH_CODE"), "int").alias("BRANCH_CODE"),
        F.col("BRANCH_NAME"),
        branch_phone(F.col("BRANCH_PHONE")).alias("BRANCH_PHONE"),
        F.col("BRANCH_STATE"),
        F.col("BRANCH_STREET"),
        F.when(zip_raw.isNull(), F.lit(DEFAULT_BRANCH_ZIP))
        .otherwise(whole_number(zip_raw, "int"))
        .alias("BRANCH_ZIP"),
        instant(F.col("LAST_UPDATED")).alias("LAST_UPDATED"),
    )


def latest_versions(transaction_feed: DataFrame) -> DataFrame:
    """One row per TRANSACTION_ID: the one that landed last.

    Re-sends are exact copies and corrections land later, so the latest LANDED_AT wins;
    rows tied on (TRANSACTION_ID, LANDED_AT) are identical, so any of them will do.
    Spark plans the `row_number() = 1` filter as a window group limit, which also runs
    before the shuffle, so even an ID delivered millions of times is reduced map-side."""
    newest_first = Window.partitionBy("TRANSACTION_ID").orderBy(F.col("LANDED_AT").desc())
    return (
        transaction_feed.withColumn("_version", F.row_number().over(newest_first))
        .where(F.col("_version") == 1)
        .drop("_version")
    )


def versions_of_matching(transaction_feed: DataFrame, condition: Column, most: int = 1_000_000) -> DataFrame:
    """Every version of the transactions of which any version meets `condition`.

    The latest version can only meet a condition if some version does, so a question about
    few transactions need not deduplicate the whole feed. Up to `most` matching rows are
    counted first and their IDs sent to all tasks; beyond that the feed comes back whole."""
    matching = transaction_feed.where(condition).select(F.col("TRANSACTION_ID").alias("_id"))
    if matching.limit(most + 1).count() > most:
        return transaction_feed
    same_id = F.col("TRANSACTION_ID").eqNullSafe(F.col("_id"))
    return transaction_feed.join(F.broadcast(matching.distinct()), same_id, "left_semi")


def curate_transaction_columns(feed_rows: DataFrame, keep=()) -> DataFrame:
    """Derive the curated transaction columns from raw feed rows (no deduplication);
    raw columns named in `keep` are passed through after them."""
    timeid = date_key(F.col("YEAR"), F.col("MONTH"), F.col("DAY"))
    return feed_rows.select(
        whole_number(F.col("BRANCH_CODE"), "int").alias("BRANCH_CODE"),
        F.col("CREDIT_CARD_NO"),
        whole_number(F.col("CUST_SSN"), "int").alias("CUST_SSN"),
        F.col("TRANSACTION_ID"),
        F.col("TRANSACTION_TYPE"),
        F.col("TRANSACTION_VALUE"),
        timeid.alias("TIMEID"),
        calendar_date(timeid).alias("TRANSACTION_DATE"),
        year_month_of(timeid).alias("YEAR_MONTH"),
        *keep,
    )


def clean_transactions(transaction_feed: DataFrame) -> DataFrame:
    """The curated transaction table: the latest version of each transaction, with the
    `yyyyMMdd` key TIMEID, its calendar-date twin and the YEAR_MONTH partition column.
    Card number, type and value pass through exactly as delivered."""
    return curate_transaction_columns(latest_versions(transaction_feed.select(*RAW_TRANSACTION_COLUMNS)))


def clean_customers(customer_feed: DataFrame, codes=AREA_CODES, seed: int = 42) -> DataFrame:
    """The curated customer table: one row per feed row.

    First and last names are title-cased word by word, middle names lower-cased, the
    apartment and street merged, and the seven-digit phone completed with a placeholder
    area code that depends only on the SSN (see `area_code`)."""
    ssn = whole_number(F.col("SSN"), "int")
    return customer_feed.select(
        F.col("CREDIT_CARD_NO"),
        F.col("CUST_CITY"),
        F.col("CUST_COUNTRY"),
        F.col("CUST_EMAIL"),
        customer_phone(area_code(F.col("SSN"), codes, seed), F.col("CUST_PHONE")).alias("CUST_PHONE"),
        F.col("CUST_STATE"),
        whole_number(F.col("CUST_ZIP"), "int").alias("CUST_ZIP"),
        name_case(F.col("FIRST_NAME")).alias("FIRST_NAME"),
        name_case(F.col("LAST_NAME")).alias("LAST_NAME"),
        instant(F.col("LAST_UPDATED")).alias("LAST_UPDATED"),
        F.lower(F.col("MIDDLE_NAME")).alias("MIDDLE_NAME"),
        ssn.alias("SSN"),
        street_address(F.col("APT_NO"), F.col("STREET_NAME")).alias("FULL_STREET_ADDRESS"),
    )


def is_json_array(body: Column) -> Column:
    """True when the text is one well-formed JSON array, an empty one included, with any
    white space around it; false for truncated text, text after the array, objects, error
    pages and null."""
    wrapped = F.from_json(F.concat(F.lit("["), body, F.lit("]")), ArrayType(StringType(), True))
    return F.coalesce(body.rlike(r"^\s*\[") & (F.size(wrapped) == 1), F.lit(False))


def json_array_records(body: Column, schema=LOANS) -> Column:
    """The objects of a JSON-array body as structs of the declared fields (missing fields
    and JSON nulls are null, other fields are dropped, values keep their text). Elements
    that are not objects give no record and do not disturb the others."""
    elements = F.from_json(body, ArrayType(StringType(), True))
    # Read as text, an object and a text that begins with a brace look alike. Where the body
    # has such a text, the elements' kinds tell them apart.
    kinds = F.transform(F.try_parse_json(body).cast("array<variant>"), F.schema_of_variant)
    known = F.coalesce(F.when(body.rlike(r'"(\{|\\u007[bB])'), kinds), F.array().cast("array<string>"))
    is_object = lambda element, kind: element.startswith("{") & F.coalesce(kind.startswith("OBJECT"), F.lit(True))
    objects = F.filter(F.zip_with(elements, known, lambda element, kind: F.when(is_object(element, kind), element)), lambda x: x.isNotNull())
    return F.transform(objects, lambda element: F.from_json(element, schema))


def usable_fetches(pages: DataFrame, schema=LOANS) -> DataFrame:
    """Fetches that returned HTTP 200 with a well-formed JSON-array body."""
    return pages.where((F.col("status_code") == 200) & is_json_array(F.col("body")))


def parse_json_records(responses: DataFrame, schema=LOANS) -> DataFrame:
    """One row per object of every usable response (HTTP 200, well-formed JSON array),
    with the declared fields as text; other responses give nothing."""
    return usable_fetches(responses, schema).select(F.inline(json_array_records(F.col("body"), schema))).select(
        *schema.fieldNames()
    )


def assign_area_codes(df: DataFrame, key: str, codes=AREA_CODES, seed: int = 42) -> DataFrame:
    """Adds AREA_CODE, a placeholder code chosen by hashing `key` (see `area_code`); one
    code in `codes` gives every row that code."""
    return df.withColumn("AREA_CODE", area_code(F.col(key), codes, seed))


def load_loan_applications(pages: DataFrame, schema=LOANS) -> DataFrame:
    """The loan table from a log of API page fetches: for each url only its latest usable
    fetch counts, and every object of that page's array becomes one row of the ten loan
    fields as text. Records repeated on two pages stay repeated."""
    latest_first = Window.partitionBy("url").orderBy(F.col("fetched_at").desc(), F.col("page_id").desc())
    latest = (
        usable_fetches(pages.select("page_id", "url", "fetched_at", "status_code", "body"), schema)
        .withColumn("_fetch", F.row_number().over(latest_first))
        .where(F.col("_fetch") == 1)
    )
    return latest.select(F.inline(json_array_records(F.col("body"), schema))).select(*schema.fieldNames())
