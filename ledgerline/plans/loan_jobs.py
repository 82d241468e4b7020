"""Loan feed audits and approval reports, run off a landing folder."""

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import loans as ops
from ledgerline.plans.landing import loans_from
from ledgerline.sources.feeds import read_feed


def loan_feed_status(spark: SparkSession, folder: str) -> DataFrame:
    """Which loan API fetches returned HTTP 200."""
    return ops.loan_feed_status(read_feed(spark, folder, "loan_feed_pages"))


def loan_feed_bad_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Fetches that yield no records, with the reason and whether they were replaced."""
    return ops.loan_feed_bad_pages(read_feed(spark, folder, "loan_feed_pages"))


def self_employed_approval_rate(spark: SparkSession, folder: str, denominator: str = "non_null") -> DataFrame:
    """Approval percentage of self-employed applicants."""
    return ops.self_employed_approval_rate(loans_from(spark, folder), denominator)


def married_male_rejection_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Rejection percentage of married male applicants."""
    return ops.married_male_rejection_rate(loans_from(spark, folder))


def approval_rate_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Approval percentage per applicant attribute value."""
    return ops.approval_rate_by_segment(loans_from(spark, folder))


def loan_record_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Missing and distinct values per loan field."""
    return ops.loan_record_quality(loans_from(spark, folder))


def duplicate_loan_records(spark: SparkSession, folder: str) -> DataFrame:
    """Applications landed more than once."""
    return ops.duplicate_loan_records(loans_from(spark, folder))


def approval_rate_by_segment_pair(spark: SparkSession, folder: str) -> DataFrame:
    """Approval percentage for every pair of applicant attributes and their values."""
    return ops.approval_rate_by_segment_pair(loans_from(spark, folder))
