"""Customer lookups, namesakes, account edits and customer-level profiles.

Names are matched under a case- and accent-insensitive collation (white space counts,
null never matches); Spark hashes and compares collated join keys by their collation
key, so these stay ordinary shuffle or broadcast equi-joins.

Account edits arrive as a table of requests and are applied in one batch: each edit is
validated, the last accepted edit per (customer, column) wins, and the result is a new
customer snapshot. Edits address customers by their SSN as it was before the batch.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import folded, money_total_or_zero
from ledgerline.schemas import CUSTOMERS, CUSTOMER_COLUMNS

NAME_PARTS = ("FIRST_NAME", "MIDDLE_NAME", "LAST_NAME")

# Edit statuses, in the order they are checked.
EDIT_STATUSES = ("unknown_customer", "unknown_column", "invalid_value", "accepted")

# Curated customer columns that hold numbers or instants; the rest accept any text.
INT_COLUMNS = tuple(f.name for f in CUSTOMERS.fields if f.dataType.simpleString() == "int")
TIMESTAMP_COLUMNS = tuple(f.name for f in CUSTOMERS.fields if f.dataType.simpleString() == "timestamp")

_WHOLE_NUMBER = r"^[+-]?[0-9]+$"
_ISO_DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$"


def _name_keys(df: DataFrame, prefix: str) -> list[Column]:
    return [folded(F.col(part)).alias(f"{prefix}{part}") for part in NAME_PARTS]


def _name_match(prefix_left: str, prefix_right: str) -> Column:
    cond = None
    for part in NAME_PARTS:
        term = F.col(f"{prefix_left}{part}") == F.col(f"{prefix_right}{part}")
        cond = term if cond is None else cond & term
    return cond


def find_customers_by_name(customers: DataFrame, lookups: DataFrame) -> DataFrame:
    """Every customer matching each lookup's first, middle and last name, ignoring case
    and accents: one row per (REQUEST_ID, customer) pair, with all customer columns."""
    requests = lookups.select("REQUEST_ID", *_name_keys(lookups, "_l_"))
    people = customers.select(*CUSTOMER_COLUMNS, *_name_keys(customers, "_c_"))
    return requests.join(people, _name_match("_l_", "_c_")).select("REQUEST_ID", *CUSTOMER_COLUMNS)


def find_customers_named(customers: DataFrame, first: str, middle: str, last: str) -> DataFrame:
    """All customers whose first, middle and last names equal the given ones, ignoring
    case and accents (white space counts; a missing middle name never matches)."""
    if middle is None:
        return customers.where(F.lit(False)).select(*CUSTOMER_COLUMNS)
    matches = None
    for part, value in zip(NAME_PARTS, (first, middle, last)):
        term = folded(F.col(part)) == folded(F.lit(value))
        matches = term if matches is None else matches & term
    return customers.where(matches).select(*CUSTOMER_COLUMNS)


def _last_four(ssn: Column) -> Column:
    return F.lpad(F.pmod(ssn, F.lit(10000)).cast("string"), 4, "0")


def resolve_customers(customers: DataFrame, lookups: DataFrame) -> DataFrame:
    """Resolve each lookup to one customer: `matched` (with the SSN), `not_found` or
    `ambiguous`. The last four SSN digits are used only to separate namesakes; text that
    is not four digits keeps no candidate.

    Candidates come from an inner join, which adaptive execution can split when one
    name is shared by a huge number of customers; they are counted per request with
    partial aggregation and attached back to the (small) batch of lookups."""
    requests = lookups.select("REQUEST_ID", "SSN_LAST4", *_name_keys(lookups, "_l_"))
    people = customers.select("SSN", *_name_keys(customers, "_c_"))
    last4 = F.col("SSN_LAST4")
    keeps = last4.rlike("^[0-9]{4}$") & (_last_four(F.col("SSN")) == last4)
    candidates = (
        requests.join(people, _name_match("_l_", "_c_"))
        .groupBy("REQUEST_ID")
        .agg(
            F.count("SSN").alias("candidates"),
            F.min("SSN").alias("any_ssn"),
            F.count_if(keeps).alias("kept"),
            F.min(F.when(keeps, F.col("SSN"))).alias("kept_ssn"),
        )
    )
    per_request = lookups.select("REQUEST_ID", "SSN_LAST4").join(candidates, "REQUEST_ID", "left")
    count, kept = F.coalesce(F.col("candidates"), F.lit(0)), F.col("kept")
    status = (
        F.when(count == 0, "not_found")
        .when(count == 1, "matched")
        .when(last4.isNull(), "ambiguous")
        .when(kept == 1, "matched")
        .when(kept > 1, "ambiguous")
        .otherwise("not_found")
    )
    ssn = F.when(count == 1, F.col("any_ssn")).when(last4.isNotNull() & (kept == 1), F.col("kept_ssn"))
    return per_request.select("REQUEST_ID", status.alias("status"), ssn.alias("SSN"))


def check_customer_account(customers: DataFrame, first: str, middle: str, last: str, ssn_last4: str | None = None) -> DataFrame:
    """The account of the one customer of that name. `ssn_last4` only parts namesakes; no
    row comes back when no customer or several are left."""
    person = F.struct(*CUSTOMER_COLUMNS)
    keeps = F.coalesce(_last_four(F.col("SSN")) == F.lit(ssn_last4), F.lit(False))
    found = find_customers_named(customers, first, middle, last).agg(
        F.count(F.lit(1)).alias("candidates"),
        F.first(person).alias("any"),
        F.count_if(keeps).alias("kept"),
        F.first(F.when(keeps, person), ignorenulls=True).alias("kept_one"),
    )
    chosen = F.when(F.col("candidates") == 1, F.col("any")).when(F.col("kept") == 1, F.col("kept_one"))
    return found.select(chosen.alias("person")).where("person IS NOT NULL").select("person.*")


def find_customer_by_ssn(customers: DataFrame, ssn) -> DataFrame:
    """The customer with this SSN (a number, or a Column such as a scalar subquery)."""
    value = ssn if isinstance(ssn, Column) else F.lit(int(ssn))
    return customers.where(F.col("SSN") == value).select(*CUSTOMER_COLUMNS)


def _valid_value(column: Column, value: Column) -> Column:
    is_int = value.rlike(_WHOLE_NUMBER) & value.try_cast("int").isNotNull()
    is_instant = value.rlike(_ISO_DATE_TIME) & value.try_cast("timestamp").isNotNull()
    return (
        F.when(value.isNull(), False)
        .when(column.isin(*INT_COLUMNS), is_int)
        .when(column.isin(*TIMESTAMP_COLUMNS), is_instant)
        .otherwise(True)
    )


def validate_customer_changes(known_ssns: DataFrame, changes: DataFrame, keep=()) -> DataFrame:
    """Each requested edit with its status, the first that applies of `unknown_customer`
    (null SSN or no such customer), `unknown_column` (not exactly a curated column
    name), `invalid_value` (null, or not castable to the column's type: whole numbers
    fitting an int for SSN and CUST_ZIP, ISO-8601 date-times for LAST_UPDATED) and
    `accepted`. `known_ssns` is any table with an SSN column, typically the customer
    feed. Columns of `changes` named in `keep` are passed on."""
    known = known_ssns.select(F.col("SSN").cast("bigint").alias("SSN")).distinct().withColumn("_known", F.lit(True))
    column, value = F.col("COLUMN_NAME"), F.col("NEW_VALUE")
    status = (
        F.when(F.col("SSN").isNull() | F.col("_known").isNull(), "unknown_customer")
        .when(~column.isin(*CUSTOMER_COLUMNS), "unknown_column")
        .when(~_valid_value(column, value), "invalid_value")
        .otherwise("accepted")
    )
    return changes.join(known, "SSN", "left").select(
        "CHANGE_SEQ", F.col("SSN").cast("bigint").alias("SSN"), "COLUMN_NAME", "NEW_VALUE", status.alias("status"), *keep
    )


def _typed(name: str, text: Column) -> Column:
    dtype = CUSTOMERS[name].dataType.simpleString()
    return text if dtype == "string" else text.try_cast(dtype)


def winning_edits(validated: DataFrame) -> DataFrame:
    """Per (SSN, COLUMN_NAME) cell with accepted edits: the winning edit (largest
    CHANGE_SEQ), its value and how many other accepted edits it overrides."""
    return (
        validated.where(F.col("status") == "accepted")
        .groupBy("SSN", "COLUMN_NAME")
        .agg(
            F.max("CHANGE_SEQ").alias("CHANGE_SEQ"),
            F.max_by("NEW_VALUE", "CHANGE_SEQ").alias("new_value"),
            (F.count(F.lit(1)) - 1).alias("edits_overridden"),
        )
    )


def apply_customer_changes(customers: DataFrame, validated: DataFrame, keep=()) -> DataFrame:
    """The customer snapshot after applying every accepted edit of a batch.

    The last accepted edit per cell wins and is stored as typed (cast to the column's
    type, no name casing or phone formatting). No customer is added or removed. The
    winning edits are pivoted to one row per SSN with one column per curated column (13
    at most), so the snapshot is a single left join. Columns of `customers` named in
    `keep` are passed through after the curated columns."""
    cells = winning_edits(validated)
    per_customer = (
        cells.groupBy(F.col("SSN").alias("_edit_ssn"))
        .pivot("COLUMN_NAME", CUSTOMER_COLUMNS)
        .agg(F.first("new_value"))
    )
    renamed = per_customer.select("_edit_ssn", *[F.col(c).alias(f"_new_{c}") for c in CUSTOMER_COLUMNS])
    joined = customers.join(renamed, customers["SSN"].cast("bigint") == renamed["_edit_ssn"], "left")
    return joined.select(
        *[
            F.when(F.col(f"_new_{c}").isNotNull(), _typed(c, F.col(f"_new_{c}"))).otherwise(customers[c]).alias(c)
            for c in CUSTOMER_COLUMNS
        ],
        *[customers[c] for c in keep],
    )


def customer_history(customers: DataFrame, validated: DataFrame, seq_range: int = 1_000_000) -> DataFrame:
    """Every version of every customer: version 1 as on file, then one more for each
    accepted edit in CHANGE_SEQ order, with the edits that began and ended it. Edits address
    customers by their SSN on file, even after an SSN edit.

    A customer's edits are cut into ranges of CHANGE_SEQ. Each range is replayed on its own
    and takes over what the ranges before it left behind, so a customer with very many
    edits is spread over tasks."""
    new = {c: f"_new_{c}" for c in CUSTOMER_COLUMNS}
    edits = validated.where(F.col("status") == "accepted").select(
        F.col("SSN").alias("_ssn"),
        F.floor(F.col("CHANGE_SEQ") / seq_range).alias("_range"),
        F.col("CHANGE_SEQ").alias("from_seq"),
        *[F.when(F.col("COLUMN_NAME") == c, F.col("NEW_VALUE")).alias(new[c]) for c in CUSTOMER_COLUMNS],
    )
    ranges = edits.groupBy("_ssn", "_range").agg(
        F.count(F.lit(1)).alias("_edits"),
        F.min("from_seq").alias("_first_seq"),
        *[F.max_by(n, F.when(F.col(n).isNotNull(), F.col("from_seq"))).alias(n) for n in new.values()],
    )
    in_order = Window.partitionBy("_ssn").orderBy("_range")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    carried = ranges.select(
        "_ssn",
        "_range",
        F.coalesce(F.sum("_edits").over(before), F.lit(0)).alias("_edits_before"),
        F.lead("_first_seq").over(in_order).alias("_next_seq"),
        *[F.last(n, ignorenulls=True).over(before).alias(f"_old{n}") for n in new.values()],
    )
    by_seq = Window.partitionBy("_ssn", "_range").orderBy("from_seq")
    so_far = by_seq.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    replayed = edits.select(
        "_ssn",
        "_range",
        "from_seq",
        F.row_number().over(by_seq).alias("_place"),
        F.lead("from_seq").over(by_seq).alias("_to_seq"),
        *[F.last(n, ignorenulls=True).over(so_far).alias(n) for n in new.values()],
    )
    later = replayed.join(carried, ["_ssn", "_range"]).select(
        "_ssn",
        (F.col("_edits_before") + F.col("_place") + 1).alias("version"),
        "from_seq",
        F.coalesce("_to_seq", "_next_seq").alias("to_seq"),
        *[F.coalesce(n, f"_old{n}").alias(n) for n in new.values()],
    )
    first = edits.groupBy("_ssn").agg(F.lit(1).cast("long").alias("version"), F.min("from_seq").alias("to_seq"))
    versions = later.unionByName(first, allowMissingColumns=True)
    return customers.join(versions, customers["SSN"].cast("bigint") == versions["_ssn"], "left").select(
        customers["SSN"].alias("customer_ssn"),
        F.coalesce("version", F.lit(1)).cast("int").alias("version"),
        "from_seq",
        "to_seq",
        *[F.when(F.col(n).isNotNull(), _typed(c, F.col(n))).otherwise(customers[c]).alias(c) for c, n in new.items()],
    )


def transactions_with_past_details(tx: DataFrame, customers: DataFrame, validated: DataFrame) -> DataFrame:
    """Dated transactions of known customers with the customer's city, state, ZIP and card on
    file as they stood at the start (UTC) of the transaction's day. Of the accepted edits
    requested before, the one with the largest CHANGE_SEQ counts. `validated` needs
    REQUESTED_AT; edits address customers by their SSN on file.

    Edits and transactions are reduced to one row per customer and day before they are put in
    order, so the busiest customer's timeline has no more rows than there are days, and no
    transaction meets every edit."""
    columns = {"CUST_CITY": "CUST_CITY", "CUST_STATE": "CUST_STATE", "CUST_ZIP": "CUST_ZIP", "CREDIT_CARD_NO": "card_on_file"}
    dated = tx.where("CUST_SSN IS NOT NULL AND TRANSACTION_DATE IS NOT NULL")
    days = dated.select(F.col("CUST_SSN").cast("bigint").alias("_ssn"), F.col("TRANSACTION_DATE").alias("_day")).distinct().withColumn("_used", F.lit(True))
    edits = validated.where((F.col("status") == "accepted") & F.col("COLUMN_NAME").isin(*columns))
    # An edit first counts on the day after its request.
    next_day = F.date_add(F.date_from_unix_date(F.floor(F.unix_micros("REQUESTED_AT") / 86_400_000_000).cast("int")), 1)
    value = F.struct("CHANGE_SEQ", "NEW_VALUE")
    changed = edits.groupBy(F.col("SSN").alias("_ssn"), next_day.alias("_day")).agg(*[F.max(F.when(F.col("COLUMN_NAME") == c, value)).alias(f"_{c}") for c in columns])
    so_far = Window.partitionBy("_ssn").orderBy("_day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    timeline = days.unionByName(changed, allowMissingColumns=True)
    stood = timeline.select("_ssn", "_day", "_used", *[F.max(f"_{c}").over(so_far)["NEW_VALUE"].alias(f"_{c}") for c in columns]).where("_used")
    on_file = customers.select(F.col("SSN").cast("bigint").alias("_ssn"), *[F.col(c).alias(f"_file_{c}") for c in columns])
    known = stood.join(on_file, "_ssn").select(
        "_ssn", "_day", *[F.when(F.col(f"_{c}").isNotNull(), _typed(c, F.col(f"_{c}"))).otherwise(F.col(f"_file_{c}")).alias(f"_{name}") for c, name in columns.items()]
    )
    own = (F.col("CUST_SSN") == F.col("_ssn")) & (F.col("TRANSACTION_DATE") == F.col("_day"))
    return dated.join(known, own).select(
        "TRANSACTION_ID", "CUST_SSN", "CREDIT_CARD_NO", "TRANSACTION_DATE", "TRANSACTION_VALUE", *[F.col(f"_{name}").alias(name) for name in columns.values()]
    )


def without_customers(tx: DataFrame, customers: DataFrame, erased: DataFrame) -> DataFrame:
    """All transactions, where those of the customers in `erased` (SSN) name neither customer
    nor card, and no other names a card that these have on file. Amounts stay as they were."""
    ssns = erased.select(F.col("SSN").alias("_ssn")).distinct()
    cards = customers.join(ssns, F.col("SSN") == F.col("_ssn"), "left_semi").select(F.col("CREDIT_CARD_NO").alias("_card")).distinct()
    marked = tx.join(ssns, F.col("CUST_SSN") == F.col("_ssn"), "left").join(cards, F.col("CREDIT_CARD_NO") == F.col("_card"), "left")
    gone = F.col("_ssn").isNotNull()
    changed = {"CUST_SSN": F.when(~gone, F.col("CUST_SSN")), "CREDIT_CARD_NO": F.when(~gone & F.col("_card").isNull(), F.col("CREDIT_CARD_NO"))}
    return marked.select(*[changed.get(c, F.col(c)).alias(c) for c in tx.columns])


def customer_change_log(customers: DataFrame, validated: DataFrame) -> DataFrame:
    """Audit log of the edits that take effect: per changed cell the winning edit, its
    new value, how many edits it overrode and the value before the batch, as text."""
    cells = winning_edits(validated)
    before = customers.select(F.col("SSN").cast("bigint").alias("SSN"), *[F.col(c).alias(f"_old_{c}") for c in CUSTOMER_COLUMNS])
    old_value = F.coalesce(
        *[F.when(F.col("COLUMN_NAME") == c, F.col(f"_old_{c}").cast("string")) for c in CUSTOMER_COLUMNS]
    )
    return cells.join(before, "SSN", "left").select(
        "SSN", "COLUMN_NAME", "CHANGE_SEQ", "new_value", "edits_overridden", old_value.alias("old_value")
    )


def namesake_groups(customers: DataFrame) -> DataFrame:
    """Customers sharing a full name (ignoring case and accents) with at least one other:
    SSN, group_id (smallest SSN of the group) and group_size.

    Groups are aggregated and joined back, never expanded into pairs."""
    named = customers.where(
        F.col("FIRST_NAME").isNotNull() & F.col("MIDDLE_NAME").isNotNull() & F.col("LAST_NAME").isNotNull()
    ).select("SSN", *_name_keys(customers, "_k_"))
    keys = [f"_k_{p}" for p in NAME_PARTS]
    groups = (
        named.groupBy(*keys)
        .agg(F.min("SSN").alias("group_id"), F.count(F.lit(1)).alias("group_size"))
        .where(F.col("group_size") > 1)
    )
    return named.join(groups, keys).select("SSN", "group_id", "group_size")


def _active_customers(tx: DataFrame) -> DataFrame:
    return tx.where(F.col("CUST_SSN").isNotNull()).select(F.col("CUST_SSN").alias("SSN")).distinct()


def dormant_customers(customers: DataFrame, tx: DataFrame) -> DataFrame:
    """Customers with no transactions at all. Transactions are reduced to their distinct
    customers first, so a very active customer cannot skew the anti join."""
    return customers.join(_active_customers(tx), "SSN", "left_anti").select(*CUSTOMER_COLUMNS)


def customer_spend_profile(customers: DataFrame, tx: DataFrame) -> DataFrame:
    """Per customer on file: transactions, money total, first and last transaction date
    and the number of distinct types used. Customers without transactions get zeros."""
    per_customer = (
        tx.where(F.col("CUST_SSN").isNotNull())
        .groupBy(F.col("CUST_SSN").alias("SSN"))
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            money_total_or_zero("TRANSACTION_VALUE").alias("total_value"),
            F.min("TRANSACTION_DATE").alias("first_date"),
            F.max("TRANSACTION_DATE").alias("last_date"),
            F.count_distinct("TRANSACTION_TYPE").alias("type_count"),
        )
    )
    return customers.select("SSN").join(per_customer, "SSN", "left").select(
        "SSN",
        F.coalesce("transaction_count", F.lit(0)).alias("transaction_count"),
        F.coalesce("total_value", F.lit(0.0)).alias("total_value"),
        "first_date",
        "last_date",
        F.coalesce("type_count", F.lit(0)).alias("type_count"),
    )


def card_customer_mismatch(tx: DataFrame, customers: DataFrame) -> DataFrame:
    """Transactions whose card is not the card on file for their customer, with the
    card on file and the smallest SSN of a customer actually holding the used card."""
    on_file = customers.select(F.col("SSN").alias("CUST_SSN"), F.col("CREDIT_CARD_NO").alias("customer_card_no"))
    mismatched = (
        tx.where(F.col("CREDIT_CARD_NO").isNotNull() & F.col("CUST_SSN").isNotNull())
        .select("TRANSACTION_ID", "CUST_SSN", "CREDIT_CARD_NO")
        .join(on_file, "CUST_SSN")
        .where(~F.col("CREDIT_CARD_NO").eqNullSafe(F.col("customer_card_no")))
    )
    holders = (
        customers.where(F.col("CREDIT_CARD_NO").isNotNull())
        .groupBy("CREDIT_CARD_NO")
        .agg(F.min("SSN").alias("card_holder_ssn"))
    )
    return mismatched.join(holders, "CREDIT_CARD_NO", "left").select(
        "TRANSACTION_ID", "CUST_SSN", "CREDIT_CARD_NO", "customer_card_no", "card_holder_ssn"
    )
