-- The customer with the largest money total, ties by smaller SSN.
SELECT CUST_SSN, CAST(coalesce(round(sum(CAST(TRANSACTION_VALUE AS DECIMAL(18, 6))), 2), 0) AS DOUBLE) AS total_value FROM tx WHERE CUST_SSN IS NOT NULL GROUP BY CUST_SSN
ORDER BY total_value DESC, CUST_SSN LIMIT 1
