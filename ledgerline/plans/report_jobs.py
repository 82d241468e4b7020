"""Spending and customer reports, run off a landing folder."""

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import reports as ops
from ledgerline.plans.landing import customers_from, transactions_from


def value_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Total transaction value per type, largest first."""
    return ops.value_by_type(transactions_from(spark, folder))


def count_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Number of transactions per type, largest first."""
    return ops.count_by_type(transactions_from(spark, folder))


def value_share_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Total value per type with its percentage share."""
    return ops.value_share_by_type(transactions_from(spark, folder))


def customers_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Number of customers per state, largest first."""
    return ops.customers_by_state(customers_from(spark, folder))


def top_customers(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k biggest-spending customers, ranked."""
    return ops.top_customers(transactions_from(spark, folder), k)


def top_months(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The k calendar months with the largest transaction value."""
    return ops.top_months(transactions_from(spark, folder), k)


def top_branches_for_type(
    spark: SparkSession, folder: str, transaction_type: str = "Healthcare", k: int = 10
) -> DataFrame:
    """The k branches with the largest value of one transaction type."""
    return ops.top_branches_for_type(transactions_from(spark, folder), transaction_type, k)


def type_coverage(spark: SparkSession, folder: str, transaction_type: str = "Healthcare") -> DataFrame:
    """Transactions and distinct branches of one transaction type."""
    return ops.type_coverage(transactions_from(spark, folder), transaction_type)


def highest_value_type(spark: SparkSession, folder: str) -> DataFrame:
    """The transaction type with the largest total value."""
    return ops.highest_value_type(transactions_from(spark, folder))


def highest_customer_state(spark: SparkSession, folder: str) -> DataFrame:
    """The state with the most customers."""
    return ops.highest_customer_state(customers_from(spark, folder))


def highest_spending_customer(spark: SparkSession, folder: str) -> DataFrame:
    """The customer with the largest total spend."""
    return ops.highest_spending_customer(transactions_from(spark, folder))


def highest_branch_for_type(spark: SparkSession, folder: str, transaction_type: str = "Healthcare") -> DataFrame:
    """The branch with the largest value of one transaction type."""
    return ops.highest_branch_for_type(transactions_from(spark, folder), transaction_type)


def type_total_range(spark: SparkSession, folder: str) -> DataFrame:
    """Smallest and largest per-type total value."""
    return ops.type_total_range(transactions_from(spark, folder))


def branch_rank_for_type(spark: SparkSession, folder: str, transaction_type: str = "Healthcare") -> DataFrame:
    """Every branch code ranked by the value of one transaction type, largest first."""
    return ops.top_branches_for_type(transactions_from(spark, folder), transaction_type, None)
