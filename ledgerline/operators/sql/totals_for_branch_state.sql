-- Transactions and money total at branches in Massachusetts, state matched ignoring case and accents.
SELECT CAST(count(t.TRANSACTION_ID) AS BIGINT) AS transaction_count,
       CAST(round(sum(CAST(t.TRANSACTION_VALUE AS DECIMAL(18, 6))), 2) AS DOUBLE) AS total_value
FROM tx t JOIN branches b ON t.BRANCH_CODE = b.BRANCH_CODE
WHERE lower(strip_accents(b.BRANCH_STATE)) = 'ma'
