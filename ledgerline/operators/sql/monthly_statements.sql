-- Transaction count and bill total per card and month, null keys kept as groups.
SELECT CREDIT_CARD_NO, YEAR_MONTH, CAST(count(*) AS BIGINT) AS transaction_count,
       CAST(round(sum(CAST(TRANSACTION_VALUE AS DECIMAL(18, 6))), 2) AS DOUBLE) AS bill_total
FROM tx GROUP BY CREDIT_CARD_NO, YEAR_MONTH
