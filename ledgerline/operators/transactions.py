"""Transaction lookups, billing and branch totals over the curated tables.

Month filters compare the YEAR_MONTH partition column, so a published table partitioned
by it is pruned to one folder. Joins to branches are left to Spark's planner: the branch
table is small, so the size-checked automatic broadcast applies, and adaptive execution
splits the hot central branch if a shuffle join is chosen instead.
"""

import hashlib
import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import folded, money_total, money_total_or_zero, month_key, to_money
from ledgerline.operators.cleaning import curate_transaction_columns
from ledgerline.schemas import BRANCH_COLUMNS, RAW_TRANSACTION_COLUMNS, SHARED_TRANSACTIONS, TRANSACTION_COLUMNS

def newest_first():
    """Listing order: latest day first, then ascending transaction ID."""
    return [F.col("TIMEID").desc(), F.col("TRANSACTION_ID").asc()]


def _whole_int(value, what: str) -> int:
    try:
        return int(str(value).strip())
    except (TypeError, ValueError):
        raise ValueError(f"{what} must be a whole number, got {value!r}") from None


def transactions_by_branch_zip(tx: DataFrame, branches: DataFrame, year, month, zip_code) -> DataFrame:
    """One month's transactions at branches whose ZIP is `zip_code` (compared as a number,
    so `02108` finds 2108), with every transaction and branch column, latest day first."""
    ym = month_key(year, month)
    zip_value = _whole_int(zip_code, "zip_code")
    month_rows = tx.where((F.col("YEAR_MONTH") == ym) & F.col("TIMEID").isNotNull())
    in_zip = branches.where(F.col("BRANCH_ZIP") == zip_value)
    branch_details = [c for c in BRANCH_COLUMNS if c != "BRANCH_CODE"]
    return (
        month_rows.join(in_zip, "BRANCH_CODE")
        .select(*TRANSACTION_COLUMNS, *branch_details)
        .orderBy(*newest_first())
    )


def transactions_by_customer_zip(tx: DataFrame, customers: DataFrame, year, month, zip_code) -> DataFrame:
    """One month's transactions by customers living in `zip_code`, latest day first.
    A semi join, so each transaction appears once however the customer table repeats."""
    ym = month_key(year, month)
    zip_value = _whole_int(zip_code, "zip_code")
    residents = customers.where(F.col("CUST_ZIP") == zip_value).select(F.col("SSN").alias("CUST_SSN"))
    return (
        tx.where(F.col("YEAR_MONTH") == ym)
        .join(residents, "CUST_SSN", "left_semi")
        .select(*TRANSACTION_COLUMNS)
        .orderBy(*newest_first())
    )


def totals_for_type(tx: DataFrame, transaction_type: str) -> DataFrame:
    """Number and money total of transactions whose type equals `transaction_type`
    ignoring case and accents (white space counts). No match gives (0, null)."""
    matching = tx.where(folded(F.col("TRANSACTION_TYPE")) == folded(F.lit(transaction_type)))
    return matching.agg(
        F.count(F.lit(1)).alias("transaction_count"),
        money_total("TRANSACTION_VALUE").alias("total_value"),
    )


def _branch_partials(tx: DataFrame, *keys: str) -> DataFrame:
    """Per branch code (and `keys`): rows, non-null transaction IDs and the exact
    (unrounded) money sum. Aggregating before any join means the join sees one row per
    code instead of every transaction, so the hot central branch never skews it."""
    return tx.groupBy("BRANCH_CODE", *keys).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count("TRANSACTION_ID").alias("_ids"),
        F.sum(to_money(F.col("TRANSACTION_VALUE"))).alias("_money"),
    )


def _rounded(total) -> F.Column:
    return F.round(total, 2).cast("double")


def totals_for_branch_state(tx: DataFrame, branches: DataFrame, state: str) -> DataFrame:
    """Number of (non-null) transaction IDs and money total handled by branches in
    `state`, matched ignoring case and accents. Null and unknown branch codes drop out."""
    in_state = branches.where(folded(F.col("BRANCH_STATE")) == folded(F.lit(state))).select("BRANCH_CODE")
    return (
        _branch_partials(tx)
        .join(in_state, "BRANCH_CODE")
        .agg(
            F.coalesce(F.sum("_ids"), F.lit(0)).cast("bigint").alias("transaction_count"),
            _rounded(F.sum("_money")).alias("total_value"),
        )
    )


BILL_LINE_COLUMNS = [
    "CREDIT_CARD_NO",
    "TRANSACTION_ID",
    "TIMEID",
    "TRANSACTION_TYPE",
    "TRANSACTION_VALUE",
    "BRANCH_CODE",
]


def monthly_bill_lines(tx: DataFrame, year, month) -> DataFrame:
    """The billing run for one month: every card's lines, each carrying the card's bill
    total. No interest, fees or carried balance.

    Totals are aggregated per card (partial aggregation before the shuffle) and joined
    back, rather than summed over a window, so a card with a huge number of lines is
    not processed by a single task."""
    ym = month_key(year, month)
    lines = tx.where((F.col("YEAR_MONTH") == ym) & F.col("CREDIT_CARD_NO").isNotNull()).select(*BILL_LINE_COLUMNS)
    totals = lines.groupBy("CREDIT_CARD_NO").agg(money_total("TRANSACTION_VALUE").alias("bill_total"))
    return (
        lines.join(totals, "CREDIT_CARD_NO")
        .select(*BILL_LINE_COLUMNS, "bill_total")
        .orderBy(F.col("CREDIT_CARD_NO"), F.col("TIMEID").desc(), F.col("TRANSACTION_ID"))
    )


def monthly_bill(tx: DataFrame, card_no, year, month) -> DataFrame:
    """One card's bill for one month: its lines, latest day first, each carrying the bill
    total. `card_no` is the exact card number text, or a Column such as a scalar
    subquery."""
    ym = month_key(year, month)
    card = card_no if isinstance(card_no, F.Column) else F.lit(str(card_no))
    lines = tx.where((F.col("YEAR_MONTH") == ym) & (F.col("CREDIT_CARD_NO") == card))
    return monthly_bill_lines(lines, year, month)


def monthly_statements(tx: DataFrame) -> DataFrame:
    """Transaction count and bill total for every card and month. A null card or month is
    a group of its own, so no amount is lost."""
    return tx.groupBy("CREDIT_CARD_NO", "YEAR_MONTH").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        money_total("TRANSACTION_VALUE").alias("bill_total"),
    )


_DATE_TEXT = re.compile(r"^[0-9]{8}$")
ORDERS = ("newest_first", "month_asc_day_desc")


def customer_transactions_between(tx: DataFrame, ssn, start: str, end: str, order: str = "newest_first") -> DataFrame:
    """A customer's transactions whose `yyyyMMdd` key lies between two inclusive bounds,
    compared as text (reversed bounds give nothing).

    `ssn` is a number or a Column (for example a scalar subquery). The YEAR_MONTH range
    implied by the bounds is added as a filter, so a partitioned table is pruned.
    `order` is `newest_first` (TIMEID descending) or `month_asc_day_desc` (months
    ascending, days descending within a month); ties break on TRANSACTION_ID."""
    start, end = str(start), str(end)
    for bound in (start, end):
        if not _DATE_TEXT.match(bound):
            raise ValueError(f"date bounds must be yyyyMMdd, got {bound!r}")
    if order not in ORDERS:
        raise ValueError(f"order must be one of {ORDERS}, got {order!r}")
    ssn_value = ssn if isinstance(ssn, F.Column) else F.lit(_whole_int(ssn, "ssn"))
    rows = tx.where(
        (F.col("CUST_SSN") == ssn_value)
        & F.col("YEAR_MONTH").between(int(start[:6]), int(end[:6]))
        & F.col("TIMEID").between(start, end)
    ).select(*TRANSACTION_COLUMNS)
    if order == "newest_first":
        return rows.orderBy(*newest_first())
    return rows.orderBy(F.col("YEAR_MONTH").asc(), F.col("TIMEID").desc(), F.col("TRANSACTION_ID").asc())


def zip_month_activity(tx: DataFrame, branches: DataFrame) -> DataFrame:
    """Number and money total of transactions for every branch ZIP and month: the ZIP
    lookup for all ZIPs at once. A null ZIP is a group; unknown branch codes drop out.
    Transactions are aggregated per (branch code, month) before the join."""
    return (
        _branch_partials(tx.where(F.col("YEAR_MONTH").isNotNull()), "YEAR_MONTH")
        .join(branches.select("BRANCH_CODE", "BRANCH_ZIP"), "BRANCH_CODE")
        .groupBy("BRANCH_ZIP", "YEAR_MONTH")
        .agg(
            F.sum("_rows").alias("transaction_count"),
            F.coalesce(_rounded(F.sum("_money")), F.lit(0.0)).alias("total_value"),
        )
    )


def state_totals(tx: DataFrame, branches: DataFrame) -> DataFrame:
    """Transaction count and money total for the branches of every state, states grouped
    upper-cased (`ma` and `MA` are one group). Transactions are aggregated per branch
    code before the join."""
    return (
        _branch_partials(tx)
        .join(branches.select("BRANCH_CODE", F.upper("BRANCH_STATE").alias("BRANCH_STATE")), "BRANCH_CODE")
        .groupBy("BRANCH_STATE")
        .agg(
            F.sum("_ids").alias("transaction_count"),
            F.coalesce(_rounded(F.sum("_money")), F.lit(0.0)).alias("total_value"),
        )
    )


def branch_monthly_totals(tx: DataFrame) -> DataFrame:
    """Per branch code and month: transactions, money total and distinct customers.
    Codes are not checked against the branch table, so orphan codes are reported too."""
    return tx.groupBy("BRANCH_CODE", "YEAR_MONTH").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        money_total_or_zero("TRANSACTION_VALUE").alias("total_value"),
        F.count_distinct("CUST_SSN").alias("customer_count"),
    )


def branch_customer_reach(tx: DataFrame, branches: DataFrame, customers: DataFrame) -> DataFrame:
    """Per branch and month: distinct customers on file who used the branch, how many of
    them live in another state than the branch (states compared upper-cased; a missing
    state on either side is not counted as another state) and that share in percent.

    Transactions are reduced to distinct (branch, month, customer) triples with partial
    aggregation before joining the customer and branch tables, so a very active customer
    or the hot central branch adds one row per month, not one per transaction."""
    visits = (
        tx.where(F.col("BRANCH_CODE").isNotNull() & F.col("YEAR_MONTH").isNotNull() & F.col("CUST_SSN").isNotNull())
        .select("BRANCH_CODE", "YEAR_MONTH", F.col("CUST_SSN").alias("SSN"))
        .distinct()
    )
    homes = customers.select("SSN", F.upper("CUST_STATE").alias("_home")).dropDuplicates(["SSN"])
    sites = branches.select("BRANCH_CODE", F.upper("BRANCH_STATE").alias("_site"))
    other_state = F.coalesce(F.col("_home") != F.col("_site"), F.lit(False))
    return (
        visits.join(homes, "SSN")
        .join(sites, "BRANCH_CODE")
        .groupBy("BRANCH_CODE", "YEAR_MONTH")
        .agg(F.count(F.lit(1)).alias("customer_count"), F.count_if(other_state).alias("out_of_state_customers"))
        .withColumn("out_of_state_pct", F.col("out_of_state_customers") * 100.0 / F.col("customer_count"))
    )


BILL_ISSUED_ON_DAY = 8


def bill_restatements(transaction_feed: DataFrame) -> DataFrame:
    """Bills that late or corrected transactions changed after they were issued, with both
    counts and totals and the amount to adjust.

    A bill of one card and month is issued at 00:00 UTC on the 8th of the next month from
    what had landed by then. A landed version of a transaction is on the issued bill if it
    landed before that and the next version did not; it is on the current bill if there is
    no next version. So one pass over the versions gives both bills."""
    versions = curate_transaction_columns(transaction_feed.select(*RAW_TRANSACTION_COLUMNS).distinct(), keep=("LANDED_AT",))
    next_landed = F.lead("LANDED_AT").over(Window.partitionBy("TRANSACTION_ID").orderBy("LANDED_AT"))
    first_day = F.try_to_date(F.concat(F.col("YEAR_MONTH").cast("string"), F.lit("01")), "yyyyMMdd")
    issued_at = (F.unix_date(F.add_months(first_day, 1)) + BILL_ISSUED_ON_DAY - 1) * F.lit(86_400_000_000)

    def landed_before_issue(landed: Column) -> Column:
        return F.coalesce(F.unix_micros(landed) < issued_at, F.lit(False))

    on_bill = versions.withColumn("_next", next_landed).where(F.col("CREDIT_CARD_NO").isNotNull() & first_day.isNotNull())
    issued = landed_before_issue(F.col("LANDED_AT")) & ~landed_before_issue(F.col("_next"))
    current = F.col("_next").isNull()
    money = to_money(F.col("TRANSACTION_VALUE"))

    def total(which: Column) -> Column:
        return F.coalesce(F.round(F.sum(F.when(which, money)), 2), F.lit(0).cast("decimal(38,2)"))

    return (
        on_bill.groupBy("CREDIT_CARD_NO", "YEAR_MONTH")
        .agg(
            F.count_if(issued).alias("issued_count"),
            total(issued).alias("issued_total"),
            F.count_if(current).alias("current_count"),
            total(current).alias("current_total"),
        )
        .where("issued_count <> current_count OR issued_total <> current_total")
        .select(
            "CREDIT_CARD_NO",
            "YEAR_MONTH",
            "issued_count",
            F.col("issued_total").cast("double").alias("issued_total"),
            "current_count",
            F.col("current_total").cast("double").alias("current_total"),
            (F.col("current_total") - F.col("issued_total")).cast("double").alias("adjustment"),
        )
    )


def _requested_bills(requests: DataFrame) -> DataFrame:
    """Requests with the first six characters of the TIMEIDs that they ask for."""
    month = F.format_string("%04d%02d", "BILL_YEAR", "BILL_MONTH")
    return requests.select("REQUEST_ID", "CREDIT_CARD_NO", month.alias("_month"))


def requested_lines(tx: DataFrame, requests: DataFrame) -> DataFrame:
    """The transactions on any requested bill, each once."""
    bills = _requested_bills(requests).select("CREDIT_CARD_NO", "_month").distinct()
    return tx.withColumn("_month", F.substring("TIMEID", 1, 6)).join(bills, ["CREDIT_CARD_NO", "_month"], "left_semi")


def card_monthly_bills(lines: DataFrame, requests: DataFrame) -> DataFrame:
    """For every request (REQUEST_ID, CREDIT_CARD_NO, BILL_YEAR, BILL_MONTH) the lines of
    that card's bill, newest first, each with the bill total. Card numbers match as exact
    text; repeated requests each get all lines. `lines` comes from `requested_lines`."""
    bill = ["CREDIT_CARD_NO", "_month"]
    totals = lines.groupBy(*bill).agg(money_total("TRANSACTION_VALUE").alias("bill_total"))
    return (
        _requested_bills(requests)
        .join(totals, bill)
        .join(lines, bill)
        .select(
            "REQUEST_ID", "CREDIT_CARD_NO", "CUST_SSN", "TRANSACTION_ID", "TRANSACTION_TYPE", "TRANSACTION_VALUE", "TIMEID",
            "BRANCH_CODE", "bill_total",
        )
        .orderBy("REQUEST_ID", *newest_first())
    )


def bill_requests_without_lines(tx: DataFrame, requests: DataFrame) -> DataFrame:
    """Bill requests that find no transactions."""
    billed = tx.select("CREDIT_CARD_NO", F.substring("TIMEID", 1, 6).alias("_month")).distinct()
    unanswered = _requested_bills(requests).join(billed, ["CREDIT_CARD_NO", "_month"], "left_anti")
    return requests.join(unanswered.select("REQUEST_ID"), "REQUEST_ID", "left_semi")


def card_use_in_several_states(tx: DataFrame, branches: DataFrame) -> DataFrame:
    """Cards used on one day at branches in two states or more, with these states
    (upper-cased, in code-point order), the transactions and their value. Transactions are
    aggregated per card, day and branch before the join."""
    sites = branches.where(F.col("BRANCH_STATE").isNotNull()).select("BRANCH_CODE", F.upper("BRANCH_STATE").alias("_state"))
    used = tx.where(F.col("CREDIT_CARD_NO").isNotNull() & F.col("TRANSACTION_DATE").isNotNull())
    return (
        _branch_partials(used, "CREDIT_CARD_NO", "TRANSACTION_DATE")
        .join(sites, "BRANCH_CODE")
        .groupBy("CREDIT_CARD_NO", "TRANSACTION_DATE")
        .agg(
            F.array_sort(F.collect_set("_state")).alias("states"),
            F.sum("_rows").alias("transaction_count"),
            F.coalesce(_rounded(F.sum("_money")), F.lit(0.0)).alias("total_value"),
        )
        .where(F.size("states") > 1)
    )


def _keyed_hash(pads: Column, text: Column) -> Column:
    """HMAC-SHA-256 in hex; `pads` holds the key's inner and outer pad."""
    inner = F.unhex(F.sha2(F.concat(pads["inner"], F.encode(text, "UTF-8")), 256))
    return F.sha2(F.concat(pads["outer"], inner), 256)


def pseudonymised_transactions(tx: DataFrame, key: bytes) -> DataFrame:
    """The transactions with references in place of SSNs and card numbers. References are
    keyed hashes: equal numbers share one, null stays null, and without the key nobody can
    work them out, not even by trying all numbers.

    The key comes in as the only row of a table, since plans and event logs show literals."""
    block = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    padded = [tuple(bytearray(b ^ pad for b in block) for pad in (0x36, 0x5C))]
    pads = tx.sparkSession.createDataFrame(padded, "inner binary, outer binary").select(F.struct("inner", "outer")).scalar()
    return tx.select(
        "TRANSACTION_ID",
        _keyed_hash(pads, F.concat(F.lit("customer "), F.col("CUST_SSN").cast("string"))).alias("customer_ref"),
        _keyed_hash(pads, F.concat(F.lit("card "), F.col("CREDIT_CARD_NO"))).alias("card_ref"),
        *SHARED_TRANSACTIONS.fieldNames()[3:],
    )
