"""Money arithmetic.

Amounts arrive as doubles holding dollars and cents. Summing doubles gives results that
depend on row order (and so on partitioning), so every money total is computed as an
exact decimal sum and rounded half up to cents only at the end. The decimal has room for
single amounts up to 10^20 with eight places, and its sums have ten digits more.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact representation used for every money sum.
MONEY_DECIMAL = "decimal(28,8)"


def to_money(value: Column) -> Column:
    """A double amount as an exact decimal."""
    return value.cast(MONEY_DECIMAL)


def money_total(value: Column | str) -> Column:
    """Aggregate: exact sum of the non-null amounts, rounded half up to cents, as a double.
    Null when there is no non-null amount."""
    value = F.col(value) if isinstance(value, str) else value
    return F.round(F.sum(to_money(value)), 2).cast("double")


def money_total_or_zero(value: Column | str) -> Column:
    """Aggregate: like money_total, but 0 when there is nothing to sum."""
    return F.coalesce(money_total(value), F.lit(0.0))
