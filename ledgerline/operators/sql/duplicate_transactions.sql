-- Transaction IDs delivered more than once, with copies, versions, landing span and value change.
SELECT TRANSACTION_ID, CAST(count(*) AS BIGINT) AS copies,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM card_txn_feed d WHERE d.TRANSACTION_ID = f.TRANSACTION_ID)) AS BIGINT) AS versions,
       timezone('UTC', min(LANDED_AT)) AS first_landed_at, timezone('UTC', max(LANDED_AT)) AS last_landed_at,
       count(DISTINCT TRANSACTION_VALUE) + max(CASE WHEN TRANSACTION_VALUE IS NULL THEN 1 ELSE 0 END) > 1 AS value_changed
FROM card_txn_feed f GROUP BY TRANSACTION_ID HAVING count(*) > 1
