"""Loan feed audits and approval-rate reports over the landed loan table.

Flags such as Self_Employed and Married are compared exactly (case-sensitive; null never
matches). Rates are computed in one aggregation pass with conditional counts.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.cleaning import is_json_array
from ledgerline.schemas import LOAN_ATTRIBUTES, LOAN_FIELDS

DENOMINATORS = ("non_null", "all_rows")


def loan_feed_status(pages: DataFrame) -> DataFrame:
    """Status audit of every API fetch: `ok` exactly when the status code is 200. Reads
    the fetch log only; no request is sent again."""
    return pages.select(
        "page_id", "url", "status_code", F.coalesce(F.col("status_code") == 200, F.lit(False)).alias("ok")
    )


def loan_feed_bad_pages(pages: DataFrame) -> DataFrame:
    """Fetches that yield no application records, with the reason (`transport_error`,
    `http_error` or `malformed_body`) and whether a later usable fetch of the same url
    replaced them. An empty array is a usable page, not a bad one."""
    status = F.col("status_code")
    flagged = pages.select(
        "page_id", "url", "fetched_at", "status_code",
        ((status == 200) & is_json_array(F.col("body"))).alias("_usable"),
    )
    reason = (
        F.when(status.isNull(), "transport_error")
        .when(status != 200, "http_error")
        .when(~F.col("_usable"), "malformed_body")
    )
    latest_usable = flagged.where("_usable").groupBy("url").agg(F.max("fetched_at").alias("_last_usable"))
    return (
        flagged.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .join(latest_usable, "url", "left")
        .select(
            "page_id", "url", "status_code", "reason",
            F.coalesce(F.col("_last_usable") > F.col("fetched_at"), F.lit(False)).alias("superseded"),
        )
    )


def cohort_rate(loans: DataFrame, cohort: Column, hit: Column, denominator: str = "all_rows") -> DataFrame:
    """One row (cohort_size, hits, pct, complement_pct) for the share of cohort rows that
    are hits. `non_null` leaves rows with a null Application_Status out of the
    denominator; `all_rows` keeps them. An empty cohort gives null percentages."""
    if denominator not in DENOMINATORS:
        raise ValueError(f"denominator must be one of {DENOMINATORS}, got {denominator!r}")
    counted = cohort & F.col("Application_Status").isNotNull() if denominator == "non_null" else cohort
    rates = loans.agg(
        F.count_if(F.coalesce(counted, F.lit(False))).alias("cohort_size"),
        F.count_if(F.coalesce(cohort & hit, F.lit(False))).alias("hits"),
    )
    pct = F.try_divide(F.col("hits") * 100.0, F.col("cohort_size"))
    return rates.select("cohort_size", "hits", pct.alias("pct"), (F.lit(100.0) - pct).alias("complement_pct"))


def self_employed_approval_rate(loans: DataFrame, denominator: str = "non_null") -> DataFrame:
    """Percentage of self-employed applicants whose application was approved (`Y`)."""
    return cohort_rate(
        loans, F.col("Self_Employed") == "Yes", F.col("Application_Status") == "Y", denominator
    )


def married_male_rejection_rate(loans: DataFrame) -> DataFrame:
    """Percentage of married male applicants whose application was rejected (`N`); the
    complement includes applications without a status."""
    return cohort_rate(
        loans,
        (F.col("Married") == "Yes") & (F.col("Gender") == "Male"),
        F.col("Application_Status") == "N",
        "all_rows",
    )


def approval_rate_by_segment(loans: DataFrame, dimensions=LOAN_ATTRIBUTES) -> DataFrame:
    """Approval percentage per (attribute, value) over applications with a status; null
    is a value of its own. The attributes are unpivoted into (dimension, value) rows and
    counted in one aggregation."""
    labelled = loans.where(F.col("Application_Status").isNotNull())
    long = labelled.unpivot(["Application_Status"], list(dimensions), "dimension", "value")
    return (
        long.groupBy("dimension", "value")
        .agg(
            F.count(F.lit(1)).alias("applications"),
            F.count_if(F.col("Application_Status") == "Y").alias("approved"),
        )
        .withColumn("approval_pct", F.col("approved") * 100.0 / F.col("applications"))
    )


def approval_rate_by_segment_pair(loans: DataFrame, dimensions=LOAN_ATTRIBUTES) -> DataFrame:
    """Approval percentage per pair of attributes and their values over applications with a
    status; null is a value of its own. Applications alike in all attributes are counted
    together first, so only these counts are spread over the pairs."""
    counted = (
        loans.where(F.col("Application_Status").isNotNull())
        .groupBy(*dimensions)
        .agg(F.count(F.lit(1)).alias("_rows"), F.count_if(F.col("Application_Status") == "Y").alias("_approved"))
    )
    pairs = [
        F.struct(
            F.lit(a).alias("dimension_1"), F.col(a).alias("value_1"), F.lit(b).alias("dimension_2"), F.col(b).alias("value_2")
        )
        for a, b in combinations(dimensions, 2)
    ]
    return (
        counted.select("_rows", "_approved", F.inline(F.array(*pairs)))
        .groupBy("dimension_1", "value_1", "dimension_2", "value_2")
        .agg(F.sum("_rows").alias("applications"), F.sum("_approved").alias("approved"))
        .withColumn("approval_pct", F.col("approved") * 100.0 / F.col("applications"))
    )


def loan_record_quality(loans: DataFrame) -> DataFrame:
    """Per loan field: rows where it is null and its number of distinct non-null values.
    An empty table gives every field with zeros."""
    long = loans.select(*LOAN_FIELDS).withColumn("_row", F.lit(1)).unpivot(["_row"], LOAN_FIELDS, "field", "value")
    counted = long.groupBy("field").agg(
        F.count_if(F.col("value").isNull()).alias("missing"),
        F.count_distinct("value").alias("distinct_values"),
    )
    fields = loans.sparkSession.createDataFrame([(name,) for name in LOAN_FIELDS], "field string")
    return fields.join(counted, "field", "left").select(
        "field",
        F.coalesce("missing", F.lit(0)).alias("missing"),
        F.coalesce("distinct_values", F.lit(0)).alias("distinct_values"),
    )


def duplicate_loan_records(loans: DataFrame) -> DataFrame:
    """Application IDs on more than one row: copies (rows) and versions (distinct rows,
    nulls equal). Identical rows are collapsed first, with partial aggregation, so an
    application repeated millions of times is reduced before the shuffle."""
    distinct_rows = (
        loans.where(F.col("Application_ID").isNotNull())
        .groupBy(*LOAN_FIELDS)
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    return (
        distinct_rows.groupBy("Application_ID")
        .agg(F.sum("_copies").alias("copies"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("copies") > 1)
    )
