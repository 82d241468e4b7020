-- Transactions and money total of type "grocery", matched ignoring case and accents.
SELECT CAST(count(*) AS BIGINT) AS transaction_count,
       CAST(round(sum(CAST(TRANSACTION_VALUE AS DECIMAL(18, 6))), 2) AS DOUBLE) AS total_value
FROM tx
WHERE lower(strip_accents(TRANSACTION_TYPE)) = 'grocery'
