-- Number of transactions per transaction type, exact text, null types dropped.
SELECT TRANSACTION_TYPE, CAST(count(*) AS BIGINT) AS transaction_count
FROM tx WHERE TRANSACTION_TYPE IS NOT NULL GROUP BY TRANSACTION_TYPE
ORDER BY transaction_count DESC, TRANSACTION_TYPE
