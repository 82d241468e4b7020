-- Transactions, money total and distinct customers per branch code and month.
SELECT BRANCH_CODE, YEAR_MONTH, CAST(count(*) AS BIGINT) AS transaction_count,
       CAST(coalesce(round(sum(CAST(TRANSACTION_VALUE AS DECIMAL(18, 6))), 2), 0) AS DOUBLE) AS total_value,
       CAST(count(DISTINCT CUST_SSN) AS BIGINT) AS customer_count
FROM tx GROUP BY BRANCH_CODE, YEAR_MONTH
