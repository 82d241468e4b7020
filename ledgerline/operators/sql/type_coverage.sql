-- Healthcare transactions and the distinct branch codes they used.
SELECT CAST(count(*) AS BIGINT) AS transaction_count, CAST(count(DISTINCT BRANCH_CODE) AS BIGINT) AS branch_count
FROM tx WHERE TRANSACTION_TYPE = 'Healthcare'
