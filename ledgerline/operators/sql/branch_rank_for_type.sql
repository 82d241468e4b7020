-- Every branch code ranked by its Healthcare money total.
SELECT BRANCH_CODE, CAST(coalesce(round(sum(CAST(TRANSACTION_VALUE AS DECIMAL(18, 6))), 2), 0) AS DOUBLE) AS total_value
FROM tx WHERE TRANSACTION_TYPE = 'Healthcare' AND BRANCH_CODE IS NOT NULL GROUP BY BRANCH_CODE
ORDER BY total_value DESC, BRANCH_CODE
