-- December 2018 bill of the card used by the lowest transaction ID: its lines with the bill total.
WITH lines AS (
    SELECT CREDIT_CARD_NO, TRANSACTION_ID, TIMEID, TRANSACTION_TYPE, TRANSACTION_VALUE, BRANCH_CODE
    FROM tx
    WHERE YEAR_MONTH = 201812
      AND CREDIT_CARD_NO = (SELECT CREDIT_CARD_NO FROM tx WHERE CREDIT_CARD_NO IS NOT NULL ORDER BY TRANSACTION_ID LIMIT 1)
)
SELECT l.*, (SELECT CAST(round(sum(CAST(TRANSACTION_VALUE AS DECIMAL(18, 6))), 2) AS DOUBLE) FROM lines) AS bill_total
FROM lines l
ORDER BY TIMEID DESC, TRANSACTION_ID
