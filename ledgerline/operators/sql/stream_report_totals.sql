-- Items of the card reports with the transactions that count for them.
WITH items AS (
    SELECT 'value_by_type' AS report, TRANSACTION_TYPE AS item, TRANSACTION_VALUE FROM tx
    UNION ALL SELECT 'top_customers', CAST(CUST_SSN AS VARCHAR), TRANSACTION_VALUE FROM tx
    UNION ALL SELECT 'top_months', CAST(YEAR_MONTH AS VARCHAR), TRANSACTION_VALUE FROM tx
    UNION ALL SELECT 'top_branches_for_type', CAST(BRANCH_CODE AS VARCHAR), TRANSACTION_VALUE FROM tx WHERE TRANSACTION_TYPE = 'Healthcare'
)
SELECT report, item, count(*) AS transaction_count,
       coalesce(CAST(round(sum(CAST(TRANSACTION_VALUE AS DECIMAL(28, 8))), 2) AS DOUBLE), 0) AS total_value
FROM items WHERE item IS NOT NULL GROUP BY report, item
