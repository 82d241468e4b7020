-- December 2018 bill lines of every card, each with the card's bill total.
WITH lines AS (
    SELECT CREDIT_CARD_NO, TRANSACTION_ID, TIMEID, TRANSACTION_TYPE, TRANSACTION_VALUE, BRANCH_CODE
    FROM tx WHERE YEAR_MONTH = 201812 AND CREDIT_CARD_NO IS NOT NULL
)
SELECT l.*, b.bill_total
FROM lines l JOIN (
    SELECT CREDIT_CARD_NO, CAST(round(sum(CAST(TRANSACTION_VALUE AS DECIMAL(18, 6))), 2) AS DOUBLE) AS bill_total
    FROM lines GROUP BY CREDIT_CARD_NO
) b USING (CREDIT_CARD_NO)
ORDER BY CREDIT_CARD_NO, TIMEID DESC, TRANSACTION_ID
