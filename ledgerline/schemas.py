"""Declared schemas of the raw feeds and the curated tables.

Raw feeds are read with these schemas instead of inferring them, so a scan never
needs an extra pass and unexpected fields are dropped. Text stays text until a
cleaning step decides how to cast it.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Raw feeds as delivered.
BRANCH_FEED = _struct(
    ("BRANCH_CODE", LongType()),
    ("BRANCH_NAME", StringType()),
    ("BRANCH_STREET", StringType()),
    ("BRANCH_CITY", StringType()),
    ("BRANCH_STATE", StringType()),
    ("BRANCH_ZIP", StringType()),
    ("BRANCH_PHONE", StringType()),
    ("LAST_UPDATED", StringType()),
)

CUSTOMER_FEED = _struct(
    ("SSN", LongType()),
    ("FIRST_NAME", StringType()),
    ("MIDDLE_NAME", StringType()),
    ("LAST_NAME", StringType()),
    ("CREDIT_CARD_NO", StringType()),
    ("APT_NO", StringType()),
    ("STREET_NAME", StringType()),
    ("CUST_CITY", StringType()),
    ("CUST_STATE", StringType()),
    ("CUST_COUNTRY", StringType()),
    ("CUST_ZIP", StringType()),
    ("CUST_PHONE", StringType()),
    ("CUST_EMAIL", StringType()),
    ("LAST_UPDATED", StringType()),
)

TRANSACTION_FEED = _struct(
    ("TRANSACTION_ID", LongType()),
    ("CREDIT_CARD_NO", StringType()),
    ("CUST_SSN", LongType()),
    ("BRANCH_CODE", LongType()),
    ("YEAR", IntegerType()),
    ("MONTH", IntegerType()),
    ("DAY", IntegerType()),
    ("TRANSACTION_TYPE", StringType()),
    ("TRANSACTION_VALUE", DoubleType()),
    ("LANDED_AT", TimestampType()),
)

LOAN_FEED_PAGES = _struct(
    ("page_id", LongType()),
    ("url", StringType()),
    ("fetched_at", TimestampType()),
    ("status_code", IntegerType()),
    ("body", StringType()),
    ("error", StringType()),
)

CUSTOMER_EDITS = _struct(
    ("CHANGE_SEQ", LongType()),
    ("SSN", LongType()),
    ("COLUMN_NAME", StringType()),
    ("NEW_VALUE", StringType()),
    ("REQUESTED_AT", TimestampType()),
)

NAME_LOOKUPS = _struct(
    ("REQUEST_ID", LongType()),
    ("FIRST_NAME", StringType()),
    ("MIDDLE_NAME", StringType()),
    ("LAST_NAME", StringType()),
    ("SSN_LAST4", StringType()),
)

BILL_REQUESTS = _struct(
    ("REQUEST_ID", LongType()),
    ("CREDIT_CARD_NO", StringType()),
    ("BILL_YEAR", IntegerType()),
    ("BILL_MONTH", IntegerType()),
)

# Every raw feed by its table name.
FEEDS = {
    "branch_feed": BRANCH_FEED,
    "card_customer_feed": CUSTOMER_FEED,
    "card_txn_feed": TRANSACTION_FEED,
    "loan_feed_pages": LOAN_FEED_PAGES,
    "customer_edits": CUSTOMER_EDITS,
    "name_lookups": NAME_LOOKUPS,
    "bill_requests": BILL_REQUESTS,
}

# Curated tables, in their published column order.
BRANCHES = _struct(
    ("BRANCH_CITY", StringType()),
    ("BRANCH_CODE", IntegerType()),
    ("BRANCH_NAME", StringType()),
    ("BRANCH_PHONE", StringType()),
    ("BRANCH_STATE", StringType()),
    ("BRANCH_STREET", StringType()),
    ("BRANCH_ZIP", IntegerType()),
    ("LAST_UPDATED", TimestampType()),
)

TRANSACTIONS = _struct(
    ("BRANCH_CODE", IntegerType()),
    ("CREDIT_CARD_NO", StringType()),
    ("CUST_SSN", IntegerType()),
    ("TRANSACTION_ID", LongType()),
    ("TRANSACTION_TYPE", StringType()),
    ("TRANSACTION_VALUE", DoubleType()),
    ("TIMEID", StringType()),
    ("TRANSACTION_DATE", DateType()),
    ("YEAR_MONTH", IntegerType()),
)

CUSTOMERS = _struct(
    ("CREDIT_CARD_NO", StringType()),
    ("CUST_CITY", StringType()),
    ("CUST_COUNTRY", StringType()),
    ("CUST_EMAIL", StringType()),
    ("CUST_PHONE", StringType()),
    ("CUST_STATE", StringType()),
    ("CUST_ZIP", IntegerType()),
    ("FIRST_NAME", StringType()),
    ("LAST_NAME", StringType()),
    ("LAST_UPDATED", TimestampType()),
    ("MIDDLE_NAME", StringType()),
    ("SSN", IntegerType()),
    ("FULL_STREET_ADDRESS", StringType()),
)

# The ten fields of a loan application record, in API order; all text.
LOAN_FIELDS = [
    "Application_ID",
    "Gender",
    "Married",
    "Dependents",
    "Education",
    "Self_Employed",
    "Credit_History",
    "Property_Area",
    "Income",
    "Application_Status",
]
LOANS = _struct(*[(name, StringType()) for name in LOAN_FIELDS])

# Applicant attributes used as segments and model features (all loan fields but the key and label).
LOAN_ATTRIBUTES = LOAN_FIELDS[1:-1]

BRANCH_COLUMNS = BRANCHES.fieldNames()
TRANSACTION_COLUMNS = TRANSACTIONS.fieldNames()
CUSTOMER_COLUMNS = CUSTOMERS.fieldNames()
RAW_TRANSACTION_COLUMNS = TRANSACTION_FEED.fieldNames()

# Raw transactions after the quality rules.
CHECKED_TRANSACTION = StructType(
    TRANSACTION_FEED.fields
    + [StructField("reasons", ArrayType(StringType()), True), StructField("quarantined", BooleanType(), True)]
)

# Every version of every customer: the edits that began and ended it, then the customer.
CUSTOMER_HISTORY = StructType(
    _struct(
        ("customer_ssn", IntegerType()),
        ("version", IntegerType()),
        ("from_seq", LongType()),
        ("to_seq", LongType()),
    ).fields
    + CUSTOMERS.fields
)

# Transactions with references in place of SSNs and card numbers.
SHARED_TRANSACTIONS = _struct(
    ("TRANSACTION_ID", LongType()),
    ("customer_ref", StringType()),
    ("card_ref", StringType()),
    ("BRANCH_CODE", IntegerType()),
    ("TRANSACTION_TYPE", StringType()),
    ("TRANSACTION_VALUE", DoubleType()),
    ("TIMEID", StringType()),
    ("TRANSACTION_DATE", DateType()),
    ("YEAR_MONTH", IntegerType()),
)
