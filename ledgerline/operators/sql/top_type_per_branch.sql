-- For each branch code, the transaction type with the largest money total.
WITH totals AS (
    SELECT BRANCH_CODE, TRANSACTION_TYPE, CAST(coalesce(round(sum(CAST(TRANSACTION_VALUE AS DECIMAL(18, 6))), 2), 0) AS DOUBLE) AS total_value
    FROM tx WHERE BRANCH_CODE IS NOT NULL AND TRANSACTION_TYPE IS NOT NULL GROUP BY BRANCH_CODE, TRANSACTION_TYPE
)
SELECT BRANCH_CODE, TRANSACTION_TYPE, total_value FROM (
    SELECT *, row_number() OVER (PARTITION BY BRANCH_CODE ORDER BY total_value DESC, TRANSACTION_TYPE) AS rn FROM totals
) WHERE rn = 1
