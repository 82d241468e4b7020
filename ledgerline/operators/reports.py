"""Reports: the numbers behind the spending and customer charts.

Reports drop null group keys, give an all-null group a total of 0, and break ties on the
ascending key. Top-k reports keep `limit` right after `orderBy`, which Spark runs as a
per-partition top-k followed by a merge, never as a full sort.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import money_total_or_zero
from ledgerline.operators.loans import married_male_rejection_rate, self_employed_approval_rate


def _ranked(df: DataFrame, measure: str, key: str) -> DataFrame:
    return df.orderBy(F.col(measure).desc(), F.col(key).asc())


def value_by_type(tx: DataFrame) -> DataFrame:
    """Money total per transaction type (exact text), largest first."""
    totals = (
        tx.where(F.col("TRANSACTION_TYPE").isNotNull())
        .groupBy("TRANSACTION_TYPE")
        .agg(money_total_or_zero("TRANSACTION_VALUE").alias("total_value"))
    )
    return _ranked(totals, "total_value", "TRANSACTION_TYPE")


def count_by_type(tx: DataFrame) -> DataFrame:
    """Number of transactions per transaction type (exact text), largest first."""
    counts = (
        tx.where(F.col("TRANSACTION_TYPE").isNotNull())
        .groupBy("TRANSACTION_TYPE")
        .agg(F.count(F.lit(1)).alias("transaction_count"))
    )
    return _ranked(counts, "transaction_count", "TRANSACTION_TYPE")


def value_share_by_type(tx: DataFrame) -> DataFrame:
    """value_by_type plus each type's percentage of the overall total (null when that
    total is 0). The overall total is a window over the per-type totals, one row per
    distinct type text, so it stays in the same plan as the aggregation instead of
    recomputing it as a separate subquery."""
    totals = value_by_type(tx)
    overall = F.sum("total_value").over(Window.partitionBy())
    return _ranked(
        totals.withColumn("share_pct", F.try_divide(F.col("total_value") * 100.0, overall)),
        "total_value",
        "TRANSACTION_TYPE",
    )


def customers_by_state(customers: DataFrame) -> DataFrame:
    """Number of customers per state of residence (exact text), largest first."""
    counts = (
        customers.where(F.col("CUST_STATE").isNotNull())
        .groupBy("CUST_STATE")
        .agg(F.count(F.lit(1)).alias("customer_count"))
    )
    return _ranked(counts, "customer_count", "CUST_STATE")


def customer_totals(tx: DataFrame) -> DataFrame:
    """Money total per non-null customer SSN, whether or not a customer record exists."""
    return (
        tx.where(F.col("CUST_SSN").isNotNull())
        .groupBy("CUST_SSN")
        .agg(money_total_or_zero("TRANSACTION_VALUE").alias("total_value"))
    )


def top_customers(tx: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with the largest total spend, ranked 1 to k (ties by smaller SSN;
    ties do not extend k)."""
    top = _ranked(customer_totals(tx), "total_value", "CUST_SSN").limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("total_value").desc(), F.col("CUST_SSN").asc()))
    return top.withColumn("rank", rank).orderBy("rank")


def highest_spending_customer(tx: DataFrame) -> DataFrame:
    """The customer with the largest total spend (a sum of purchases, not the largest one)."""
    return _ranked(customer_totals(tx), "total_value", "CUST_SSN").limit(1)


def top_months(tx: DataFrame, k: int = 3) -> DataFrame:
    """The k calendar months with the largest money total. Year and month are the text
    slices of TIMEID; ties break on year, then month."""
    totals = (
        tx.where(F.col("TIMEID").isNotNull())
        .groupBy(
            F.substring("TIMEID", 1, 4).alias("transaction_year"),
            F.substring("TIMEID", 5, 2).alias("transaction_month"),
        )
        .agg(money_total_or_zero("TRANSACTION_VALUE").alias("total_value"))
    )
    return totals.orderBy(
        F.col("total_value").desc(), F.col("transaction_year").asc(), F.col("transaction_month").asc()
    ).limit(k)


def branch_totals_for_type(tx: DataFrame, transaction_type: str) -> DataFrame:
    """Money total per non-null branch code of one transaction type (exact text). Codes
    are not checked against the branch table, so orphan code 0 counts."""
    return (
        tx.where((F.col("TRANSACTION_TYPE") == F.lit(transaction_type)) & F.col("BRANCH_CODE").isNotNull())
        .groupBy("BRANCH_CODE")
        .agg(money_total_or_zero("TRANSACTION_VALUE").alias("total_value"))
    )


def top_branches_for_type(tx: DataFrame, transaction_type: str = "Healthcare", k: int | None = 10) -> DataFrame:
    """The k branch codes with the largest value of one type; `k=None` lists them all."""
    ranked = _ranked(branch_totals_for_type(tx, transaction_type), "total_value", "BRANCH_CODE")
    return ranked if k is None else ranked.limit(k)


def highest_branch_for_type(tx: DataFrame, transaction_type: str = "Healthcare") -> DataFrame:
    """The branch code with the largest value of one transaction type."""
    return top_branches_for_type(tx, transaction_type, 1)


def type_coverage(tx: DataFrame, transaction_type: str = "Healthcare") -> DataFrame:
    """For one type (exact text): transactions and distinct non-null branch codes."""
    return tx.where(F.col("TRANSACTION_TYPE") == F.lit(transaction_type)).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.count_distinct("BRANCH_CODE").alias("branch_count"),
    )


def highest_value_type(tx: DataFrame) -> DataFrame:
    """The transaction type with the largest money total."""
    return value_by_type(tx).limit(1)


def highest_customer_state(customers: DataFrame) -> DataFrame:
    """The state with the most customers."""
    return customers_by_state(customers).limit(1)


def measure_range(df: DataFrame, measure: str) -> DataFrame:
    """Smallest and largest value of a measure, for chart axis limits; null when empty."""
    return df.agg(F.min(measure).alias("min_value"), F.max(measure).alias("max_value"))


def type_total_range(tx: DataFrame) -> DataFrame:
    """Smallest and largest per-type money total."""
    return measure_range(value_by_type(tx), "total_value")


def _bars(chart: str, report: DataFrame, measure: str, *keys: str) -> DataFrame:
    """A report's rows as bars, largest first, ties by its keys; the keys as text are the
    label."""
    order = Window.orderBy(F.col(measure).desc(), *keys)
    label = F.concat(*[F.col(k).cast("string") for k in keys])
    return _chart(report, chart, F.row_number().over(order), label, F.col(measure))


def _slices(chart: str, rate: DataFrame, hit: str, other: str) -> DataFrame:
    """The two parts of a rate."""
    parts = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(x).alias("x"), F.col(v).alias("v")) for i, x, v in ((1, hit, "pct"), (2, other, "complement_pct"))])
    return _chart(rate.select(F.inline(parts)), chart, F.col("i"), F.col("x"), F.col("v"))


def _chart(df: DataFrame, chart: str, position: Column, label: Column, value: Column) -> DataFrame:
    return df.select(
        F.lit(chart).alias("chart"), position.cast("int").alias("position"), label.alias("label"), value.cast("double").alias("value")
    )


def chart_data(tx: DataFrame, customers: DataFrame, loans: DataFrame) -> DataFrame:
    """One row per bar or slice of the seven standard charts: chart, position (from 1),
    label and value."""
    return reduce(
        DataFrame.unionByName,
        [
            _bars("value_by_type", value_by_type(tx), "total_value", "TRANSACTION_TYPE"),
            _bars("customers_by_state", customers_by_state(customers), "customer_count", "CUST_STATE"),
            _bars("top_customers", top_customers(tx), "total_value", "CUST_SSN"),
            _bars("top_months", top_months(tx), "total_value", "transaction_year", "transaction_month"),
            _bars("top_branches_for_type", top_branches_for_type(tx), "total_value", "BRANCH_CODE"),
            _slices("self_employed_approval_rate", self_employed_approval_rate(loans), "Approved", "Not Approved"),
            _slices("married_male_rejection_rate", married_male_rejection_rate(loans), "Rejected", "Approved"),
        ],
    )
