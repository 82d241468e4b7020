-- Transactions and money total per branch ZIP and month.
SELECT b.BRANCH_ZIP, t.YEAR_MONTH, CAST(count(*) AS BIGINT) AS transaction_count,
       CAST(coalesce(round(sum(CAST(t.TRANSACTION_VALUE AS DECIMAL(18, 6))), 2), 0) AS DOUBLE) AS total_value
FROM tx t JOIN branches b ON t.BRANCH_CODE = b.BRANCH_CODE
WHERE t.YEAR_MONTH IS NOT NULL
GROUP BY b.BRANCH_ZIP, t.YEAR_MONTH
