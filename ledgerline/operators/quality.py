"""Data-quality checks on the raw feeds and the curated tables.

Rule flags are plain boolean columns computed in one projection; reports count them in
one aggregation pass. Lookups of known customers and branches are joins against the
distinct keys of the master files.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.cleaning import instant
from ledgerline.schemas import RAW_TRANSACTION_COLUMNS

# Validation rules of the raw transaction feed, in report order.
TRANSACTION_RULES = (
    "duplicate_id",
    "null_date_part",
    "invalid_date",
    "null_value",
    "negative_value",
    "null_type",
    "null_customer",
    "unknown_customer",
    "null_branch",
    "unknown_branch",
    "null_card",
)

# Rules that do not keep a row from loading: duplicates are resolved by keeping the
# latest version, and negative amounts are legitimate refunds.
NON_BLOCKING_RULES = ("duplicate_id", "negative_value")
QUARANTINE_RULES = tuple(r for r in TRANSACTION_RULES if r not in NON_BLOCKING_RULES)


def _known(keys: DataFrame, key: str, alias: str, flag: str) -> DataFrame:
    return keys.select(F.col(key).alias(alias)).where(F.col(alias).isNotNull()).distinct().withColumn(flag, F.lit(True))


def _row_rules() -> dict:
    """The rules that a raw row breaks on its own, by name, as boolean columns."""
    year, month, day = F.col("YEAR"), F.col("MONTH"), F.col("DAY")
    parts_present = year.isNotNull() & month.isNotNull() & day.isNotNull()
    real_date = F.try_to_date(F.concat_ws("-", year, month, day), "y-M-d").isNotNull()
    return {
        "null_date_part": ~parts_present,
        "invalid_date": parts_present & ~real_date,
        "null_value": F.col("TRANSACTION_VALUE").isNull(),
        "negative_value": F.coalesce(F.col("TRANSACTION_VALUE") < 0, F.lit(False)),
        "null_type": F.col("TRANSACTION_TYPE").isNull(),
        "null_customer": F.col("CUST_SSN").isNull(),
        "null_branch": F.col("BRANCH_CODE").isNull(),
        "null_card": F.col("CREDIT_CARD_NO").isNull(),
    }


def _flagged_feed(feed: DataFrame, customer_feed: DataFrame, branch_feed: DataFrame) -> DataFrame:
    """The raw rows with one boolean column per row-level rule (all but duplicate_id)."""
    customers = _known(customer_feed, "SSN", "CUST_SSN", "_known_customer")
    branches = _known(branch_feed, "BRANCH_CODE", "BRANCH_CODE", "_known_branch")
    flags = {
        **_row_rules(),
        "unknown_customer": F.col("CUST_SSN").isNotNull() & F.col("_known_customer").isNull(),
        "unknown_branch": F.col("BRANCH_CODE").isNotNull() & F.col("_known_branch").isNull(),
    }
    return (
        feed.select(*RAW_TRANSACTION_COLUMNS)
        .join(customers, "CUST_SSN", "left")
        .join(branches, "BRANCH_CODE", "left")
        .select(*RAW_TRANSACTION_COLUMNS, *[flag.alias(name) for name, flag in flags.items()])
    )


def _rows_with_unknown_key(feed: DataFrame, known: DataFrame, key: str, rule: str) -> DataFrame:
    """One row (rule, failing_rows): feed rows whose non-null `key` is not in `known`.
    Rows are counted per key value first (partial aggregation), so the anti join sees one
    row per distinct key, however skewed the feed is."""
    per_key = feed.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    return (
        per_key.join(known, key, "left_anti")
        .agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("failing_rows"))
        .select(F.lit(rule).alias("rule"), "failing_rows")
    )


def validate_transactions(feed: DataFrame, customer_feed: DataFrame, branch_feed: DataFrame) -> DataFrame:
    """How many raw rows break each validation rule; every rule has a row, repeats are
    counted as delivered, and a row may break several rules.

    Only counts are needed, so no row is joined: the row-level rules are counted in one
    pass, `duplicate_id` from per-ID counts, and the unknown customer and branch rules
    from per-key counts checked against the distinct keys of the master files. The
    results are stacked as rule rows."""
    row_rules = _row_rules()
    per_rule = feed.agg(*[F.count_if(flag).alias(name) for name, flag in row_rules.items()]).unpivot(
        [], list(row_rules), "rule", "failing_rows"
    )
    duplicates = (
        feed.groupBy("TRANSACTION_ID")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .agg(F.coalesce(F.sum(F.when(F.col("_rows") > 1, F.col("_rows"))), F.lit(0)).cast("bigint").alias("failing_rows"))
        .select(F.lit("duplicate_id").alias("rule"), "failing_rows")
    )
    customers = customer_feed.select(F.col("SSN").alias("CUST_SSN")).where(F.col("CUST_SSN").isNotNull()).distinct()
    branches = branch_feed.select("BRANCH_CODE").where(F.col("BRANCH_CODE").isNotNull()).distinct()
    unknown_customer = _rows_with_unknown_key(feed, customers, "CUST_SSN", "unknown_customer")
    unknown_branch = _rows_with_unknown_key(feed, branches, "BRANCH_CODE", "unknown_branch")
    order = F.array_position(F.array(*[F.lit(r) for r in TRANSACTION_RULES]), F.col("rule"))
    return (
        duplicates.unionByName(per_rule)
        .unionByName(unknown_customer)
        .unionByName(unknown_branch)
        .orderBy(order)
        .select("rule", "failing_rows")
    )


def _reasons(rules) -> Column:
    return F.filter(F.array(*[F.when(F.col(r), F.lit(r)) for r in rules]), lambda name: name.isNotNull())


def checked_transactions(feed: DataFrame, customer_feed: DataFrame, branch_feed: DataFrame) -> DataFrame:
    """Every raw row with `reasons`, the blocking rules it breaks in report order, and
    `quarantined`, true when there are any."""
    flagged = _flagged_feed(feed, customer_feed, branch_feed).withColumn("reasons", _reasons(QUARANTINE_RULES))
    return flagged.select(*RAW_TRANSACTION_COLUMNS, "reasons", (F.size("reasons") > 0).alias("quarantined"))


def duplicate_transactions(feed: DataFrame) -> DataFrame:
    """Transaction IDs delivered more than once: copies, distinct versions (nulls equal),
    first and last landing time, and whether the amount changed (null counts as a value).

    Identical rows are collapsed first with partial aggregation, so an ID re-sent a huge
    number of times is reduced before any shuffle."""
    distinct_rows = feed.groupBy(*RAW_TRANSACTION_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    per_id = distinct_rows.groupBy("TRANSACTION_ID").agg(
        F.sum("_copies").alias("copies"),
        F.count(F.lit(1)).alias("versions"),
        F.min("LANDED_AT").alias("first_landed_at"),
        F.max("LANDED_AT").alias("last_landed_at"),
        (F.count_distinct("TRANSACTION_VALUE") + F.max(F.col("TRANSACTION_VALUE").isNull().cast("int"))).alias("_values"),
    )
    return per_id.where(F.col("copies") > 1).select(
        "TRANSACTION_ID", "copies", "versions", "first_landed_at", "last_landed_at",
        (F.col("_values") > 1).alias("value_changed"),
    )


def orphan_transactions(tx: DataFrame, customer_feed: DataFrame, branch_feed: DataFrame) -> DataFrame:
    """Curated transactions whose branch code or customer SSN is null or unknown."""
    customers = _known(customer_feed, "SSN", "CUST_SSN", "_known_customer")
    branches = _known(branch_feed, "BRANCH_CODE", "BRANCH_CODE", "_known_branch")
    flagged = (
        tx.select("TRANSACTION_ID", "BRANCH_CODE", "CUST_SSN")
        .join(customers, "CUST_SSN", "left")
        .join(branches, "BRANCH_CODE", "left")
        .select(
            "TRANSACTION_ID", "BRANCH_CODE", "CUST_SSN",
            F.col("_known_branch").isNull().alias("orphan_branch"),
            F.col("_known_customer").isNull().alias("orphan_customer"),
        )
    )
    return flagged.where(F.col("orphan_branch") | F.col("orphan_customer"))


def branch_feed_quality(branch_feed: DataFrame) -> DataFrame:
    """Per raw branch record: which cleaning defaults and format problems apply."""
    zip_raw, phone, state = F.col("BRANCH_ZIP"), F.col("BRANCH_PHONE"), F.col("BRANCH_STATE")
    return branch_feed.select(
        "BRANCH_CODE",
        zip_raw.isNull().alias("zip_defaulted"),
        (zip_raw.isNotNull() & zip_raw.try_cast("int").isNull()).alias("zip_invalid"),
        F.coalesce(~phone.rlike("^[0-9]{10}$"), F.lit(True)).alias("phone_malformed"),
        (state.isNotNull() & (state != F.upper(state))).alias("state_not_upper"),
        instant(F.col("LAST_UPDATED")).isNull().alias("last_updated_missing"),
    )
