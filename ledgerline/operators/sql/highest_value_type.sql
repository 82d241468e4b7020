-- The transaction type with the largest money total.
SELECT TRANSACTION_TYPE, CAST(coalesce(round(sum(CAST(TRANSACTION_VALUE AS DECIMAL(18, 6))), 2), 0) AS DOUBLE) AS total_value
FROM tx WHERE TRANSACTION_TYPE IS NOT NULL GROUP BY TRANSACTION_TYPE
ORDER BY total_value DESC, TRANSACTION_TYPE LIMIT 1
