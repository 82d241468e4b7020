"""Jobs against expected rows written by hand. All rows here are made up for the tests."""

import datetime as dt
import hashlib
import hmac

import pytest

from ledgerline.operators import customers as people, loans, quality, transactions as ops
from ledgerline.operators.cleaning import clean_transactions, load_loan_applications
from ledgerline.operators.groups import linked_customer_groups
from ledgerline.schemas import BILL_REQUESTS, BRANCH_FEED, BRANCHES, CUSTOMER_EDITS, CUSTOMER_FEED, CUSTOMERS, LOAN_FEED_PAGES, LOANS, TRANSACTION_FEED
from tests.conftest import rows_of


def landed(text):
    return dt.datetime.fromisoformat(text)


def wide(spark, schema, rows):
    """Rows given as dictionaries; fields left out are null."""
    return spark.createDataFrame([tuple(row.get(name) for name in schema.fieldNames()) for row in rows], schema)


@pytest.fixture(scope="module")
def tx(spark):
    at = landed("2018-03-02")
    rows = [
        (1, "A", 5, 1, 2018, 3, 2, "Gas", 4.005, at),
        (2, "A", 5, 2, 2018, 3, 2, "Gas", 2.0, at),
        (3, "A", 5, 1, 2018, 5, 1, "Bills", 4.01, at),
        (4, "B", 6, 1, 2018, 3, 9, "Bills", None, at),
        (5, "B", 7, 9, 2018, 3, 9, None, 3.0, at),
        (6, None, None, None, 2018, 2, 30, "gas", 1.0, at),
        (7, "C", 8, 3, 2018, 3, 2, "Gas", 6.01, at),
    ]
    return clean_transactions(spark.createDataFrame(rows, TRANSACTION_FEED))


@pytest.fixture(scope="module")
def branches(spark):
    sites = [(1, "MA", 2108), (2, "ny", 10001), (3, "ma", 2108), (4, None, None)]
    return wide(spark, BRANCHES, [{"BRANCH_CODE": c, "BRANCH_STATE": s, "BRANCH_ZIP": z} for c, s, z in sites])


@pytest.fixture(scope="module")
def customers(spark):
    made = [(5, "A", "MA", "Ann", "b", "Lee"), (6, "A", "MA", "ANN", "B", "Leé"), (8, None, "MA", "Ann", None, "Lee"), (10009, "D", None, "Bo", "c", "Ray")]
    names = ("SSN", "CREDIT_CARD_NO", "CUST_STATE", "FIRST_NAME", "MIDDLE_NAME", "LAST_NAME")
    return wide(spark, CUSTOMERS, [dict(zip(names, row)) for row in made])


def same(df, expected):
    assert sorted(map(repr, rows_of(df))) == sorted(map(repr, expected))


def test_loan_pages_and_branch_checks_with_odd_values(spark):
    body = '[{"Application_ID": "LA1"}, "{not an object", "{\\"Application_ID\\": \\"text\\"}", 5, null, {"Gender": "Male"}]'
    page = spark.createDataFrame([(1, "u", landed("2019-01-01"), 200, body, None)], LOAN_FEED_PAGES)
    same(load_loan_applications(page).select("Application_ID", "Gender"), [("LA1", None), (None, "Male")])
    branch = wide(spark, BRANCH_FEED, [{"BRANCH_CODE": 1, "LAST_UPDATED": "12:30"}])
    assert quality.branch_feed_quality(branch).first()["last_updated_missing"]


def test_linked_customers_over_chains_and_busy_cards(spark, customers):
    chain = [(i, f"c{i}") for i in range(100, 140)] + [(i, f"c{i + 1}") for i in range(100, 140)]
    busy = [(i, "busy") for i in range(1000, 1200)]
    used = spark.createDataFrame([*chain, *busy, (5, "x"), (None, "busy"), (7, None)] * 2, "CUST_SSN int, CREDIT_CARD_NO string")
    expected = [(5, 5, 2, 1), (6, 5, 2, 1)] + [(i, 100, 40, 39) for i in range(100, 140)] + [(i, 1000, 200, 1) for i in range(1000, 1200)]
    same(linked_customer_groups(customers, used), expected)


def test_edits_count_from_the_day_after_their_request(spark, customers, tx):
    edits = [
        (3, 5, "CUST_STATE", "NY", landed("2018-03-01T23:59:59")),
        (9, 5, "CUST_STATE", "CA", landed("2018-03-02T00:00:00")),
        (2, 5, "CUST_STATE", "TX", landed("2018-04-01")),
        (4, 5, "CUST_ZIP", "n/a", landed("2018-01-01")),
        (5, 6, "CREDIT_CARD_NO", "Z", landed("2017-01-01")),
    ]
    checked = people.validate_customer_changes(customers, spark.createDataFrame(edits, CUSTOMER_EDITS), keep=["REQUESTED_AT"])
    made = people.transactions_with_past_details(tx, customers, checked)
    same(made.select("TRANSACTION_ID", "CUST_STATE", "card_on_file"), [(1, "NY", "A"), (2, "NY", "A"), (3, "CA", "A"), (4, "MA", "Z"), (7, "MA", None)])


def test_erased_customers_leave_their_amounts(spark, customers, tx):
    erased = spark.createDataFrame([(6,), (6,)], "SSN int")
    made = people.without_customers(tx, customers, erased).select("TRANSACTION_ID", "CUST_SSN", "CREDIT_CARD_NO", "TRANSACTION_VALUE")
    same(made, [(1, 5, None, 4.005), (2, 5, None, 2.0), (3, 5, None, 4.01), (4, None, None, None), (5, 7, "B", 3.0), (6, None, None, 1.0), (7, 8, "C", 6.01)])


def test_totals_per_branch_and_month(tx, branches):
    same(ops.zip_month_activity(tx, branches), [(2108, 201803, 3, 10.02), (10001, 201803, 1, 2.0), (2108, 201805, 1, 4.01)])
    same(
        ops.branch_monthly_totals(tx),
        [(1, 201803, 2, 4.01, 2), (2, 201803, 1, 2.0, 1), (1, 201805, 1, 4.01, 1), (9, 201803, 1, 3.0, 1), (None, 201802, 1, 1.0, 0), (3, 201803, 1, 6.01, 1)],
    )


def test_bill_lines_carry_the_total_of_their_card(tx):
    lines = [tuple(r) for r in ops.monthly_bill_lines(tx, 2018, 3).select("CREDIT_CARD_NO", "TRANSACTION_ID", "bill_total").collect()]
    assert lines == [("A", 1, 6.01), ("A", 2, 6.01), ("B", 4, 3.0), ("B", 5, 3.0), ("C", 7, 6.01)]


def test_customers_and_their_transactions(tx, customers):
    same(people.dormant_customers(customers, tx).select("SSN"), [(10009,)])
    same(
        people.customer_spend_profile(customers, tx).where("SSN IN (5, 10009)"),
        [(5, 3, 10.02, dt.date(2018, 3, 2), dt.date(2018, 5, 1), 2), (10009, 0, 0.0, None, None, 0)],
    )
    same(people.card_customer_mismatch(tx, customers), [(4, 6, "B", "A", None), (7, 8, "C", None, None)])
    same(people.namesake_groups(customers), [(5, 5, 2), (6, 5, 2)])


def test_orphans_and_quarantine(spark, tx):
    known = wide(spark, CUSTOMER_FEED, [{"SSN": n} for n in (5, 6, 8)])
    sites = wide(spark, BRANCH_FEED, [{"BRANCH_CODE": n} for n in (1, 2, 3)])
    same(quality.orphan_transactions(tx, known, sites), [(5, 9, 7, True, True), (6, None, None, True, True)])
    feed = spark.createDataFrame([(1, "A", 5, 1, 2018, 3, 2, "Gas", 4.0, landed("2018-03-02")), (2, "A", 5, 1, 2018, 2, 30, "Gas", -1.0, landed("2018-03-02"))], TRANSACTION_FEED)
    checked = {r["TRANSACTION_ID"]: (r["quarantined"], set(r["reasons"] or [])) for r in quality.checked_transactions(feed, known, sites).collect()}
    assert checked == {1: (False, set()), 2: (True, {"invalid_date"})}


def test_loans_by_pair_and_repeated(spark):
    made = [("a", "Male", "Yes", "Y"), ("a", "Male", "Yes", "Y"), ("b", "Male", None, "N"), ("b", "Male", "Yes", "N"), ("c", "Male", "Yes", None)]
    table = wide(spark, LOANS, [dict(zip(("Application_ID", "Gender", "Married", "Application_Status"), row)) for row in made])
    pairs = loans.approval_rate_by_segment_pair(table)
    same(pairs.where("dimension_1 = 'Gender' AND dimension_2 = 'Married'"), [("Gender", "Male", "Married", "Yes", 3, 2, 66.666667), ("Gender", "Male", "Married", None, 1, 0, 0.0)])
    assert pairs.select("dimension_1", "dimension_2").distinct().count() == 28
    same(loans.duplicate_loan_records(table), [("a", 2, 1), ("b", 2, 2)])


def test_bills_changed_after_issue(spark):
    rows = [
        (1, "A", 5, 1, 2018, 3, 2, "Gas", 4.0, landed("2018-03-02")),  # stays as it is
        (2, "A", 5, 1, 2018, 3, 31, "Gas", 2.5, landed("2018-04-08")),  # lands too late for its bill
        (3, "B", 5, 1, 2018, 3, 5, "Gas", 7.0, landed("2018-04-07T23:59:59")),
        (3, "C", 5, 1, 2018, 3, 5, "Gas", 7.0, landed("2018-04-09")),  # moves to another card
        (4, "D", 5, 1, 2018, 3, 5, "Gas", 1.0, landed("2018-03-06")),
        (4, "D", 5, 1, 2018, 3, 5, "Gas", 9.0, landed("2018-03-07")),  # corrected before the bill
        (5, "E", 5, 1, 2018, 13, 5, "Gas", 9.0, landed("2018-03-07")),  # no real month
    ]
    expected = [("A", 201803, 1, 4.0, 2, 6.5, 2.5), ("B", 201803, 1, 7.0, 0, 0.0, -7.0), ("C", 201803, 0, 0.0, 1, 7.0, 7.0)]
    same(ops.bill_restatements(spark.createDataFrame(rows, TRANSACTION_FEED)), expected)
    same(ops.bill_restatements(spark.createDataFrame(rows * 2, TRANSACTION_FEED)), expected)


def test_requested_bills(spark, tx):
    requests = spark.createDataFrame([(1, "A", 2018, 3), (2, "A", 2018, 3), (3, "A ", 2018, 3), (4, "B", 2018, 5)], BILL_REQUESTS)
    lines = ops.card_monthly_bills(ops.requested_lines(tx, requests), requests)
    assert [(r["REQUEST_ID"], r["TRANSACTION_ID"], r["bill_total"]) for r in lines.collect()] == [(1, 1, 6.01), (1, 2, 6.01), (2, 1, 6.01), (2, 2, 6.01)]
    same(ops.bill_requests_without_lines(tx, requests), [(3, "A ", 2018, 3), (4, "B", 2018, 5)])


def test_cards_in_several_states(spark, tx, branches):
    same(ops.card_use_in_several_states(tx, branches), [("A", dt.date(2018, 3, 2), ("MA", "NY"), 2, 6.01)])


def test_account_check_needs_digits_only_for_namesakes(customers):
    def found(*names):
        return [r["SSN"] for r in people.check_customer_account(customers, *names).collect()]

    assert found("bo", "C", "RAY", "1234") == found("bo", "C", "RAY") == [10009]
    assert found("ann", "b", "lee", "0006") == [6]
    assert found("ann", "b", "lee") == found("ann", "b", "lee", "6") == found("no", "b", "lee") == []


@pytest.mark.parametrize("seq_range", [2, 1000])
def test_history_replays_edits_in_order(spark, customers, seq_range):
    at = landed("2018-03-02")
    made = [(1, 5, "SSN", "77", at), (2, 5, "CUST_STATE", "NY", at), (4, 5, "CUST_ZIP", "x", at), (5, 5, "CUST_STATE", "ny", at), (7, 6, "CUST_ZIP", "3", at)]
    checked = people.validate_customer_changes(customers, spark.createDataFrame(made, CUSTOMER_EDITS))
    history = people.customer_history(customers, checked, seq_range)
    same(
        history.where("customer_ssn < 8").select("customer_ssn", "version", "from_seq", "to_seq", "SSN", "CUST_STATE", "CUST_ZIP"),
        [(5, 1, None, 1, 5, "MA", None), (5, 2, 1, 2, 77, "MA", None), (5, 3, 2, 5, 77, "NY", None), (5, 4, 5, None, 77, "ny", None), (6, 1, None, 7, 6, "MA", None), (6, 2, 7, None, 6, "MA", 3)],
    )
    same(history.where("to_seq IS NULL").select(*CUSTOMERS.fieldNames()), rows_of(people.apply_customer_changes(customers, checked)))


def test_references_are_keyed_hashes(tx):
    shared = ops.pseudonymised_transactions(tx, b"made-up key")
    got = {r["TRANSACTION_ID"]: (r["customer_ref"], r["card_ref"]) for r in shared.collect()}
    reference = lambda text: hmac.new(b"made-up key", text.encode(), hashlib.sha256).hexdigest()
    assert got[1] == got[3] == (reference("customer 5"), reference("card A")) and got[6] == (None, None)
    assert "made-up" not in shared._jdf.queryExecution().toString()
    other = {r["customer_ref"] for r in ops.pseudonymised_transactions(tx, b"k" * 100).collect()}
    assert not other & {customer for customer, _ in got.values() if customer}
