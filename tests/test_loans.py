"""Loan audits and rates on small hand-built rows."""

import datetime as dt

from ledgerline.operators.loans import (
    approval_rate_by_segment,
    loan_feed_bad_pages,
    married_male_rejection_rate,
    self_employed_approval_rate,
)
from ledgerline.schemas import LOAN_FEED_PAGES, LOANS


# Made-up loan applications for the tests below.
def loans(spark, rows):
    full = [(f"LA{i:09d}", g, m, "0", "Graduate", s, "1", "Urban", "low", st) for i, (g, m, s, st) in enumerate(rows)]
    return spark.createDataFrame(full, LOANS)


def test_self_employed_denominators(spark):
    df = loans(spark, [("Male", "Yes", "Yes", "Y"), ("Male", "Yes", "Yes", "N"), ("Male", "Yes", "Yes", None),
                       ("Male", "No", "yes", "Y"), ("Male", "No", None, "Y")])
    non_null = self_employed_approval_rate(df).first()
    assert (non_null["cohort_size"], non_null["hits"], non_null["pct"], non_null["complement_pct"]) == (2, 1, 50.0, 50.0)
    all_rows = self_employed_approval_rate(df, "all_rows").first()
    assert all_rows["cohort_size"] == 3 and abs(all_rows["pct"] - 100 / 3) < 1e-9


def test_empty_cohort_and_no_hits(spark):
    empty = self_employed_approval_rate(loans(spark, [("Male", "No", "No", "Y")])).first()
    assert (empty["cohort_size"], empty["hits"], empty["pct"], empty["complement_pct"]) == (0, 0, None, None)
    none_rejected = married_male_rejection_rate(loans(spark, [("Male", "Yes", "No", "Y"), ("Male", "Yes", "No", None)])).first()
    assert (none_rejected["cohort_size"], none_rejected["hits"], none_rejected["pct"], none_rejected["complement_pct"]) == (2, 0, 0.0, 100.0)


def test_segments_keep_null_values(spark):
    df = loans(spark, [(None, "Yes", "No", "Y"), ("Male", "Yes", "No", "N"), ("Male", "Yes", "No", None)])
    rows = {(r["dimension"], r["value"]): (r["applications"], r["approved"]) for r in approval_rate_by_segment(df).collect()}
    assert rows[("Gender", None)] == (1, 1)
    assert rows[("Gender", "Male")] == (1, 0)
    assert rows[("Married", "Yes")] == (2, 1)


def test_bad_pages_reasons_and_superseded(spark):
    # Made-up API fetches for the test; one body is cut off on purpose.
    t = lambda h: dt.datetime(2020, 1, 1, h)
    pages = spark.createDataFrame(
        [
            (1, "u1", t(1), None, None, "timeout"),
            (2, "u1", t(2), 200, "[]", None),
            (3, "u2", t(1), 500, "oops", None),
            (4, "u3", t(1), 200, '[{"Application_ID": "LA1"', None),
            (5, "u3", t(0), 200, '[{"Application_ID": "LA1"}]', None),
            (6, "u4", t(1), 200, None, None),
        ],
        LOAN_FEED_PAGES,
    )
    out = {r["page_id"]: (r["reason"], r["superseded"]) for r in loan_feed_bad_pages(pages).collect()}
    assert out == {
        1: ("transport_error", True),
        3: ("http_error", False),
        4: ("malformed_body", False),
        6: ("malformed_body", False),
    }


def test_every_object_of_a_valid_array_is_read(spark):
    from ledgerline.operators.cleaning import load_loan_applications
    from ledgerline.operators.loans import loan_feed_bad_pages, loan_record_quality

    # Made-up response bodies for the test.
    bodies = {
        1: '\n [{"Application_ID": "A", "Income": null}]\r\n',
        2: '[1, {"Application_ID": "B"}, "text", null, [2]]',
        3: '[{"Application_ID": "C"}] [1]',
        4: '[{"Application_ID": "D"}',
        5: "[]",
        6: '{"Application_ID": "E"}',
        7: '[{"Application_ID": "F"}], [1]',
    }
    pages = spark.createDataFrame([(k, f"u{k}", 200, body) for k, body in bodies.items()], "page_id long, url string, status_code int, body string")
    pages = pages.selectExpr("page_id", "url", "timestamp'2020-01-01 00:00:00' AS fetched_at", "status_code", "body")
    assert sorted(r.Application_ID for r in load_loan_applications(pages).collect()) == ["A", "B"]
    assert sorted(r.page_id for r in loan_feed_bad_pages(pages).collect()) == [3, 4, 6, 7]
    empty = load_loan_applications(pages.where("page_id = 5"))
    assert {tuple(r)[1:] for r in loan_record_quality(empty).collect()} == {(0, 0)}
    assert loan_record_quality(empty).count() == 10


def test_text_without_a_date_is_no_instant(spark):
    from pyspark.sql import functions as F

    from ledgerline.operators.cleaning import instant

    rows = spark.createDataFrame([("12:30",), ("2018-04-18T16:51:47.000-04:00",), ("0000-00-00 00:00:00",), (None,)], "t string")
    assert [r[0] is None for r in rows.select(instant(F.col("t"))).collect()] == [True, False, True, True]


def test_money_sums_take_very_large_amounts(spark):
    from ledgerline.functions import money_total

    rows = spark.createDataFrame([(1e13,), (0.25,)], "v double")
    assert rows.select(money_total("v")).first()[0] == 1e13 + 0.25
