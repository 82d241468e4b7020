"""Cleaning rules on small hand-built rows, including odd ones."""

import datetime as dt


from ledgerline.operators.cleaning import (
    clean_branches,
    clean_customers,
    clean_transactions,
    load_loan_applications,
)
from ledgerline.schemas import BRANCH_FEED, CUSTOMER_FEED, LOAN_FEED_PAGES, TRANSACTION_FEED


def branch_rows(spark, rows):
    return spark.createDataFrame(rows, BRANCH_FEED)


def test_branch_zip_default_and_casts(spark):
    # Made-up branch records for the test, with deliberately malformed ZIPs, phones and times.
    rows = [
        (1, "A", "S", "C", "MA", None, "2125550123", "2018-04-18T16:51:47.000-04:00"),
        (2, "A", "S", "C", "ma", "02100", "21255", None),
        (3, "A", "S", "C", "NY", "abc", None, "0000-00-00 00:00:00"),
        (4, "A", "S", "C", "NY", "12345-6789", "212-555-0123", "garbage"),
    ]
    out = {r["BRANCH_CODE"]: r for r in clean_branches(branch_rows(spark, rows)).collect()}
    assert out[1]["BRANCH_ZIP"] == 99999
    assert out[2]["BRANCH_ZIP"] == 2100
    assert out[3]["BRANCH_ZIP"] is None
    assert out[4]["BRANCH_ZIP"] is None
    assert out[1]["BRANCH_PHONE"] == "(212)555-0123"
    assert out[2]["BRANCH_PHONE"] == "(212)55-"
    assert out[3]["BRANCH_PHONE"] is None
    assert out[4]["BRANCH_PHONE"] == "(212)-55-5-01"
    assert out[1]["LAST_UPDATED"] == dt.datetime(2018, 4, 18, 20, 51, 47)
    assert out[2]["LAST_UPDATED"] is None and out[3]["LAST_UPDATED"] is None and out[4]["LAST_UPDATED"] is None
    assert out[2]["BRANCH_STATE"] == "ma"


# Made-up customer records for the tests below (names, SSNs and card numbers are invented).
def customer_row(ssn, first="mARY-ann o'NEIL mcDonald", middle="LEE", last="d'arcy", apt="12", street="Elm Road",
                 zip_code="02108", phone="5550123"):
    return (ssn, first, middle, last, "4000000000000001", apt, street, "Town", "MA", "United States", zip_code,
            phone, "a@example.com", "2018-04-21T12:49:02.000-04:00")


def test_customer_names_address_phone(spark):
    rows = [customer_row(101), customer_row(102, first="ŁUKASZ", apt=None, zip_code="n/a", phone=None, middle=None)]
    out = {r["SSN"]: r for r in clean_customers(spark.createDataFrame(rows, CUSTOMER_FEED)).collect()}
    assert out[101]["FIRST_NAME"] == "Mary-ann O'neil Mcdonald"
    assert out[101]["LAST_NAME"] == "D'arcy"
    assert out[101]["MIDDLE_NAME"] == "lee"
    assert out[101]["FULL_STREET_ADDRESS"] == "12, Elm Road"
    assert out[101]["CUST_ZIP"] == 2108
    assert out[101]["CUST_PHONE"][0] == "(" and out[101]["CUST_PHONE"][4:] == ")555-0123"
    assert out[101]["CUST_PHONE"][1:4] in {"123", "456", "789"}
    assert out[102]["FIRST_NAME"] == "Łukasz"
    assert out[102]["FULL_STREET_ADDRESS"] is None
    assert out[102]["CUST_ZIP"] is None
    assert out[102]["CUST_PHONE"] is None
    assert out[102]["MIDDLE_NAME"] is None


def test_area_code_is_stable_across_partitionings(spark):
    rows = [customer_row(100000 + i) for i in range(200)]
    df = spark.createDataFrame(rows, CUSTOMER_FEED)
    one = {r["SSN"]: r["CUST_PHONE"] for r in clean_customers(df.coalesce(1)).collect()}
    many = {r["SSN"]: r["CUST_PHONE"] for r in clean_customers(df.repartition(8)).collect()}
    assert one == many
    assert {phone[1:4] for phone in one.values()} == {"123", "456", "789"}


def txn(tid, y, m, d, value=10.0, landed="2018-03-07 10:00:00", card="4000", ssn=101, branch=1, kind="Grocery"):
    return (tid, card, ssn, branch, y, m, d, kind, value, dt.datetime.fromisoformat(landed))


def test_transaction_date_keys(spark):
    rows = [txn(1, 2018, 2, 5), txn(2, 2018, 2, 30), txn(3, 2018, None, 5), txn(4, 2018, 12, None)]
    out = {r["TRANSACTION_ID"]: r for r in clean_transactions(spark.createDataFrame(rows, TRANSACTION_FEED)).collect()}
    assert (out[1]["TIMEID"], out[1]["TRANSACTION_DATE"], out[1]["YEAR_MONTH"]) == ("20180205", dt.date(2018, 2, 5), 201802)
    assert (out[2]["TIMEID"], out[2]["TRANSACTION_DATE"], out[2]["YEAR_MONTH"]) == ("20180230", None, 201802)
    assert (out[3]["TIMEID"], out[3]["TRANSACTION_DATE"], out[3]["YEAR_MONTH"]) == (None, None, None)
    assert out[4]["YEAR_MONTH"] is None


def test_latest_version_wins(spark):
    rows = [
        txn(7, 2018, 3, 1, 10.0, "2018-03-02 00:00:00"),
        txn(7, 2018, 3, 1, 10.0, "2018-03-02 00:00:00"),
        txn(7, 2018, 3, 1, 12.5, "2018-06-01 00:00:00"),
        txn(8, 2018, 3, 1, 5.0, "2018-03-03 00:00:00"),
        txn(8, 2018, 3, 1, 5.0, "2018-03-03 00:00:00"),
    ]
    out = clean_transactions(spark.createDataFrame(rows, TRANSACTION_FEED).repartition(3))
    assert sorted((r["TRANSACTION_ID"], r["TRANSACTION_VALUE"]) for r in out.collect()) == [(7, 12.5), (8, 5.0)]


def test_cleaning_runs_without_python_workers(spark):
    df = spark.createDataFrame([txn(1, 2018, 2, 5)], TRANSACTION_FEED)
    plans = [
        clean_transactions(df)._jdf.queryExecution().executedPlan().toString(),
    ]
    for plan in plans:
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def page(page_id, url, fetched, status, body, error=None):
    return (page_id, url, dt.datetime.fromisoformat(fetched), status, body, error)


def test_loan_pages_latest_usable_fetch_per_url(spark):
    # Made-up API fetches for the test; some bodies are cut off or malformed on purpose.
    rows = [
        page(1, "u1", "2020-01-01 00:00:00", 200, '[{"Application_ID": "LA1", "Gender": "Male", "Extra": 1}]'),
        page(2, "u1", "2020-01-02 00:00:00", 200, '[{"Application_ID": "LA2", "Credit_History": 1}, {"Application_ID": "LA3"}]'),
        page(3, "u1", "2020-01-03 00:00:00", 200, '[{"Application_ID": "LA9"'),
        page(4, "u2", "2020-01-01 00:00:00", None, None, "read timeout"),
        page(5, "u3", "2020-01-01 00:00:00", 500, "Internal Server Error"),
        page(6, "u4", "2020-01-01 00:00:00", 200, "[]"),
        page(7, "u5", "2020-01-01 00:00:00", 200, '{"Application_ID": "LA7"}'),
        page(8, "u6", "2020-01-01 00:00:00", 200, '[{"Application_ID": "LA8"}] trailing'),
        page(9, "u7", "2020-01-01 00:00:00", 200, '[{"Application_ID": "LA2", "Credit_History": "1"}]'),
    ]
    loans = load_loan_applications(spark.createDataFrame(rows, LOAN_FEED_PAGES))
    got = sorted((r["Application_ID"], r["Credit_History"], r["Gender"]) for r in loans.collect())
    assert got == [("LA2", "1", None), ("LA2", "1", None), ("LA3", None, None)]
    assert loans.columns[0] == "Application_ID" and len(loans.columns) == 10


def test_parse_all_usable_responses_and_assign_codes(spark):
    from ledgerline.operators.cleaning import assign_area_codes, parse_json_records

    pages = spark.createDataFrame(
        [
            page(1, "u1", "2020-01-01 00:00:00", 200, '[{"Application_ID": "LA1"}, {"Application_ID": "LA2"}]'),
            page(2, "u1", "2020-01-02 00:00:00", 200, '[{"Application_ID": "LA3"}]'),
            page(3, "u2", "2020-01-01 00:00:00", 404, '[{"Application_ID": "LA4"}]'),
        ],
        LOAN_FEED_PAGES,
    )
    assert sorted(r["Application_ID"] for r in parse_json_records(pages).collect()) == ["LA1", "LA2", "LA3"]
    people = spark.createDataFrame([(i,) for i in range(50)], "SSN long")
    codes = {r["AREA_CODE"] for r in assign_area_codes(people, "SSN").collect()}
    assert codes == {"123", "456", "789"}
    assert {r["AREA_CODE"] for r in assign_area_codes(people, "SSN", codes=("555",)).collect()} == {"555"}
