-- Transactions and money total per upper-cased branch state.
SELECT upper(b.BRANCH_STATE) AS BRANCH_STATE, CAST(count(t.TRANSACTION_ID) AS BIGINT) AS transaction_count,
       CAST(coalesce(round(sum(CAST(t.TRANSACTION_VALUE AS DECIMAL(18, 6))), 2), 0) AS DOUBLE) AS total_value
FROM tx t JOIN branches b ON t.BRANCH_CODE = b.BRANCH_CODE
GROUP BY upper(b.BRANCH_STATE)
