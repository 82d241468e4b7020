-- The lines of every requested card bill, newest first, each with the bill total.
WITH lines AS (
    SELECT r.REQUEST_ID, t.CREDIT_CARD_NO, t.CUST_SSN, t.TRANSACTION_ID, t.TRANSACTION_TYPE, t.TRANSACTION_VALUE, t.TIMEID, t.BRANCH_CODE
    FROM bill_requests r JOIN tx t
      ON t.CREDIT_CARD_NO = r.CREDIT_CARD_NO AND substr(t.TIMEID, 1, 6) = printf('%04d%02d', r.BILL_YEAR, r.BILL_MONTH)
)
SELECT *, CAST(round(sum(CAST(TRANSACTION_VALUE AS DECIMAL(18, 6))) OVER (PARTITION BY REQUEST_ID), 2) AS DOUBLE) AS bill_total
FROM lines ORDER BY REQUEST_ID, TIMEID DESC, TRANSACTION_ID
