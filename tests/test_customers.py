"""Customer lookups and edits on small hand-built rows."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerline.operators.customers import (
    apply_customer_changes,
    customer_change_log,
    resolve_customers,
    validate_customer_changes,
)
from ledgerline.schemas import CUSTOMERS, CUSTOMER_EDITS, NAME_LOOKUPS

T0 = dt.datetime(2018, 1, 1)


def customers(spark):
    # Made-up customers for the test: two namesakes (SSNs ending 0015 and 7015) and one other.
    rows = [
        ("4000000000000001", "Town", "United States", "a@example.com", "(123)555-0101", "MA", 2108, "Alex", "Doe", T0, "lee", 100000015, "1, Elm Road"),
        ("4000000000000002", "Town", "United States", "b@example.com", "(456)555-0102", "MA", 2108, "ALEX", "doe", T0, "Lee", 100007015, "2, Elm Road"),
        ("4000000000000003", "City", "United States", "c@example.com", "(789)555-0103", "NY", 10001, "José", "Núñez", T0, "ray", 100000003, "3, Oak Road"),
    ]
    return spark.createDataFrame(rows, CUSTOMERS)


def test_resolve_statuses(spark):
    lookups = spark.createDataFrame(
        [
            (1, "alex", "LEE", "DOE", None),
            (2, "alex", "lee", "doe", "0015"),
            (3, "alex", "lee", "doe", "9999"),
            (4, "alex", "lee", "doe", "15"),
            (5, "JOSE", "Ray", "nunez", "0000"),
            (6, "no", "such", "name", None),
            (7, "alex", None, "doe", None),
        ],
        NAME_LOOKUPS,
    )
    out = {r["REQUEST_ID"]: (r["status"], r["SSN"]) for r in resolve_customers(customers(spark), lookups).collect()}
    assert out == {
        1: ("ambiguous", None),
        2: ("matched", 100000015),
        3: ("not_found", None),
        4: ("not_found", None),
        5: ("matched", 100000003),
        6: ("not_found", None),
        7: ("not_found", None),
    }


# Made-up edit requests for the tests below.
def edits(spark, rows):
    return spark.createDataFrame(
        [(seq, ssn, col, val, T0 + dt.timedelta(minutes=seq)) for seq, ssn, col, val in rows], CUSTOMER_EDITS
    )


def known(spark):
    return customers(spark).select(F.col("SSN").cast("bigint").alias("SSN"))


def test_validation_order(spark):
    batch = edits(
        spark,
        [
            (1, None, "CUST_CITY", "X"),
            (2, 999, "CUST_CITY", "X"),
            (3, 100000015, "cust_city", "X"),
            (4, 100000015, " CUST_ZIP", "02110"),
            (5, 100000015, "CUST_ZIP", "n/a"),
            (6, 100000015, "CUST_ZIP", None),
            (7, 100000015, "LAST_UPDATED", "yesterday"),
            (8, 100000015, "LAST_UPDATED", "2019-09-13T10:00:00.000-04:00"),
            (9, 100000015, "SSN", "99999999999"),
            (10, 100000015, "CUST_PHONE", "anything at all"),
        ],
    )
    out = {r["CHANGE_SEQ"]: r["status"] for r in validate_customer_changes(known(spark), batch).collect()}
    assert out == {
        1: "unknown_customer", 2: "unknown_customer", 3: "unknown_column", 4: "unknown_column",
        5: "invalid_value", 6: "invalid_value", 7: "invalid_value", 8: "accepted", 9: "invalid_value", 10: "accepted",
    }


def test_apply_last_accepted_edit_wins_and_ssn_edit_keeps_other_edits(spark):
    batch = edits(
        spark,
        [
            (1, 100000015, "CUST_CITY", "First"),
            (2, 100000015, "CUST_CITY", "Second"),
            (3, 100000015, "CUST_ZIP", "02110"),
            (4, 100000015, "CUST_ZIP", "not a zip"),
            (5, 100000003, "SSN", "200000003"),
            (6, 100000003, "CUST_CITY", "Moved"),
            (7, 100000003, "LAST_UPDATED", "2019-09-13T10:00:00.000-04:00"),
        ],
    )
    validated = validate_customer_changes(known(spark), batch)
    out = {r["FULL_STREET_ADDRESS"]: r for r in apply_customer_changes(customers(spark), validated).collect()}
    assert out["1, Elm Road"]["CUST_CITY"] == "Second"
    assert out["1, Elm Road"]["CUST_ZIP"] == 2110
    assert out["3, Oak Road"]["SSN"] == 200000003
    assert out["3, Oak Road"]["CUST_CITY"] == "Moved"
    assert out["3, Oak Road"]["LAST_UPDATED"] == dt.datetime(2019, 9, 13, 14, 0)
    assert out["2, Elm Road"]["CUST_CITY"] == "Town"
    log = {(r["SSN"], r["COLUMN_NAME"]): r for r in customer_change_log(customers(spark), validated).collect()}
    assert log[(100000015, "CUST_CITY")]["edits_overridden"] == 1
    assert log[(100000015, "CUST_CITY")]["old_value"] == "Town"
    assert log[(100000015, "CUST_CITY")]["new_value"] == "Second"
    assert log[(100000015, "CUST_ZIP")]["old_value"] == "2108"


def test_no_accepted_edits_changes_nothing(spark):
    batch = edits(spark, [(1, 999, "CUST_CITY", "X"), (2, 100000015, "NOPE", "X")])
    before = sorted(customers(spark).collect())
    after = sorted(apply_customer_changes(customers(spark), validate_customer_changes(known(spark), batch)).collect())
    assert before == after


def test_single_name_search(spark):
    from ledgerline.operators.customers import find_customers_named

    found = sorted(r["SSN"] for r in find_customers_named(customers(spark), "ALEX", "lee", "DOE").collect())
    assert found == [100000015, 100007015]
    assert [r["SSN"] for r in find_customers_named(customers(spark), "jose", "RAY", "nunez").collect()] == [100000003]
    assert find_customers_named(customers(spark), "Alex", None, "Doe").count() == 0
    assert find_customers_named(customers(spark), "Alex ", "lee", "Doe").count() == 0


def test_name_search_ignores_the_case_of_the_lookup(spark):
    from ledgerline.operators.customers import find_customers_by_name
    from ledgerline.plans.landing import customers_from
    from ledgerline.sources.feeds import read_feed
    from tests.conftest import assert_same_rows, data_dir, rows_of

    folder = data_dir("sf0.01")
    people = customers_from(spark, folder)
    lookups = read_feed(spark, folder, "name_lookups")
    as_given = rows_of(find_customers_by_name(people, lookups))
    for recase in (F.upper, F.lower, F.initcap):
        recased = lookups.select(
            "REQUEST_ID",
            recase("FIRST_NAME").alias("FIRST_NAME"),
            recase("MIDDLE_NAME").alias("MIDDLE_NAME"),
            recase("LAST_NAME").alias("LAST_NAME"),
            "SSN_LAST4",
        )
        assert_same_rows(rows_of(find_customers_by_name(people, recased)), as_given)
    assert len(as_given) > 0
