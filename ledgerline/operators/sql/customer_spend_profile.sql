-- Per customer: transactions, money total, first and last date and distinct types.
SELECT c.SSN,
       CAST(count(t.CUST_SSN) AS BIGINT) AS transaction_count,
       CAST(coalesce(round(sum(CAST(t.TRANSACTION_VALUE AS DECIMAL(18, 6))), 2), 0) AS DOUBLE) AS total_value,
       min(t.TRANSACTION_DATE) AS first_date, max(t.TRANSACTION_DATE) AS last_date,
       CAST(count(DISTINCT t.TRANSACTION_TYPE) AS BIGINT) AS type_count
FROM customers c LEFT JOIN tx t ON t.CUST_SSN = c.SSN
GROUP BY c.SSN
