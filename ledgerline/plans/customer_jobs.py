"""Customer lookups, account edits and customer profiles, run off a landing folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import customers as ops, groups
from ledgerline.plans.landing import customers_from, transactions_from
from ledgerline.sources.feeds import read_feed


def find_customers_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer matching each name lookup of the batch."""
    return ops.find_customers_by_name(customers_from(spark, folder), read_feed(spark, folder, "name_lookups"))


def find_customers_named(
    spark: SparkSession, folder: str, first: str | None = None, middle: str | None = None, last: str | None = None
) -> DataFrame:
    """Account details of everyone with one first, middle and last name, ignoring case and
    accents. Without any name, that of the smallest SSN with a full name is looked up."""
    customers = customers_from(spark, folder)
    if first is middle is last is None:
        named = customers.dropna(subset=list(ops.NAME_PARTS)).orderBy("SSN").select(*ops.NAME_PARTS).first()
        first, middle, last = named or (None, None, None)
    return ops.find_customers_named(customers, first, middle, last)


def resolve_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Each name lookup resolved to one customer, or not_found / ambiguous."""
    return ops.resolve_customers(customers_from(spark, folder), read_feed(spark, folder, "name_lookups"))


def find_customer_by_ssn(spark: SparkSession, folder: str, ssn=None) -> DataFrame:
    """A customer's account details by SSN; by default the smallest SSN on file."""
    if ssn is None:
        ssn = customers_from(spark, folder).agg(F.min("SSN")).scalar()
    return ops.find_customer_by_ssn(customers_from(spark, folder), ssn)


def validated_changes(spark: SparkSession, folder: str) -> DataFrame:
    return ops.validate_customer_changes(
        read_feed(spark, folder, "card_customer_feed"), read_feed(spark, folder, "customer_edits")
    )


def validate_customer_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Each requested customer edit with its status."""
    return validated_changes(spark, folder)


def customer_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Audit log of the edits that take effect."""
    return ops.customer_change_log(customers_from(spark, folder), validated_changes(spark, folder))


def namesake_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Customers who share a full name with another."""
    return ops.namesake_groups(customers_from(spark, folder))


def dormant_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers on file with no transactions."""
    return ops.dormant_customers(customers_from(spark, folder), transactions_from(spark, folder))


def customer_spend_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: transactions, spend, first and last date, types used."""
    return ops.customer_spend_profile(customers_from(spark, folder), transactions_from(spark, folder))


def card_customer_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions made with a card other than the customer's card on file."""
    return ops.card_customer_mismatch(transactions_from(spark, folder), customers_from(spark, folder))


def check_customer_account(
    spark: SparkSession, folder: str, first: str | None = None, middle: str | None = None, last: str | None = None,
    ssn_last4: str | None = None,
) -> DataFrame:
    """The account of one person found by name, with the last four SSN digits to part
    namesakes. Without a name, the customer with the smallest SSN that has namesakes is
    checked or, where nobody has, the smallest SSN with a full name."""
    customers = customers_from(spark, folder)
    if first is middle is last is None:
        ssn = ops.namesake_groups(customers).agg(F.min("SSN")).first()[0]
        named = customers.dropna(subset=list(ops.NAME_PARTS)).where(F.lit(True) if ssn is None else F.col("SSN") == ssn)
        person = named.orderBy("SSN").select(*ops.NAME_PARTS, "SSN").first()
        if person:
            first, middle, last, ssn_last4 = *person[:3], f"{person['SSN'] % 10000:04d}"
    if isinstance(ssn_last4, int):
        ssn_last4 = f"{ssn_last4:04d}"
    return ops.check_customer_account(customers, first, middle, last, ssn_last4)


def transactions_with_past_details(spark: SparkSession, folder: str) -> DataFrame:
    """Every dated transaction with its customer's address and card on file of that day."""
    checked = ops.validate_customer_changes(
        read_feed(spark, folder, "card_customer_feed"), read_feed(spark, folder, "customer_edits"), keep=["REQUESTED_AT"]
    )
    return ops.transactions_with_past_details(transactions_from(spark, folder), customers_from(spark, folder), checked)


def linked_customer_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of customers connected by cards that they share."""
    return groups.linked_customer_groups(customers_from(spark, folder), transactions_from(spark, folder))
