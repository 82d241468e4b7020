-- The three calendar months with the largest money total.
SELECT substr(TIMEID, 1, 4) AS transaction_year, substr(TIMEID, 5, 2) AS transaction_month, CAST(coalesce(round(sum(CAST(TRANSACTION_VALUE AS DECIMAL(18, 6))), 2), 0) AS DOUBLE) AS total_value
FROM tx WHERE TIMEID IS NOT NULL GROUP BY 1, 2
ORDER BY total_value DESC, transaction_year, transaction_month LIMIT 3
