-- Smallest and largest per-type money total.
SELECT min(total_value) AS min_value, max(total_value) AS max_value FROM (
    SELECT TRANSACTION_TYPE, CAST(coalesce(round(sum(CAST(TRANSACTION_VALUE AS DECIMAL(18, 6))), 2), 0) AS DOUBLE) AS total_value
    FROM tx WHERE TRANSACTION_TYPE IS NOT NULL GROUP BY TRANSACTION_TYPE
)
