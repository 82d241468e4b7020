-- Money total per transaction type and its percentage of the sum of all type totals.
WITH by_type AS (
    SELECT TRANSACTION_TYPE, CAST(coalesce(round(sum(CAST(TRANSACTION_VALUE AS DECIMAL(18, 6))), 2), 0) AS DOUBLE) AS total_value
    FROM tx WHERE TRANSACTION_TYPE IS NOT NULL GROUP BY TRANSACTION_TYPE
)
SELECT TRANSACTION_TYPE, total_value,
       CASE WHEN sum(total_value) OVER () = 0 THEN NULL ELSE total_value * 100.0 / sum(total_value) OVER () END AS share_pct
FROM by_type ORDER BY total_value DESC, TRANSACTION_TYPE
