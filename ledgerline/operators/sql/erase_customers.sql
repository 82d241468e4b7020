-- All transactions, no longer pointing to the customers whose erasure was requested.
WITH candidates AS (
    SELECT l.REQUEST_ID, l.SSN_LAST4, c.SSN, lpad(CAST(c.SSN % 10000 AS VARCHAR), 4, '0') = l.SSN_LAST4 AS kept
    FROM name_lookups l JOIN customers c
      ON strip_accents(lower(l.FIRST_NAME)) = strip_accents(lower(c.FIRST_NAME))
     AND strip_accents(lower(l.MIDDLE_NAME)) = strip_accents(lower(c.MIDDLE_NAME))
     AND strip_accents(lower(l.LAST_NAME)) = strip_accents(lower(c.LAST_NAME))
),
erased AS (
    SELECT DISTINCT CASE WHEN count(*) = 1 THEN min(SSN) ELSE min(SSN) FILTER (WHERE kept) END AS SSN
    FROM candidates GROUP BY REQUEST_ID HAVING count(*) = 1 OR count(*) FILTER (WHERE kept) = 1
)
SELECT BRANCH_CODE,
       CASE WHEN coalesce(CUST_SSN IN (SELECT SSN FROM erased), false)
              OR CREDIT_CARD_NO IN (SELECT CREDIT_CARD_NO FROM customers JOIN erased USING (SSN) WHERE CREDIT_CARD_NO IS NOT NULL)
            THEN NULL ELSE CREDIT_CARD_NO END AS CREDIT_CARD_NO,
       CASE WHEN CUST_SSN IN (SELECT SSN FROM erased) THEN NULL ELSE CUST_SSN END AS CUST_SSN,
       TRANSACTION_ID, TRANSACTION_TYPE, TRANSACTION_VALUE, TIMEID, TRANSACTION_DATE, YEAR_MONTH
FROM tx
