-- The ten customers with the largest money total, ranked, ties by smaller SSN.
WITH totals AS (
    SELECT CUST_SSN, CAST(coalesce(round(sum(CAST(TRANSACTION_VALUE AS DECIMAL(18, 6))), 2), 0) AS DOUBLE) AS total_value FROM tx WHERE CUST_SSN IS NOT NULL GROUP BY CUST_SSN
)
SELECT CUST_SSN, total_value, CAST(row_number() OVER (ORDER BY total_value DESC, CUST_SSN) AS INTEGER) AS rank
FROM totals ORDER BY total_value DESC, CUST_SSN LIMIT 10
