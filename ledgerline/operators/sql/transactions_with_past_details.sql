-- Each transaction with its customer's details at the start of its day.
WITH known_edits AS (
    SELECT v.*, e.REQUESTED_AT FROM validated_changes v JOIN customer_edits e USING (CHANGE_SEQ) WHERE v.status = 'accepted'
),
details AS (
    SELECT t.TRANSACTION_ID,
           arg_max(NEW_VALUE, CHANGE_SEQ) FILTER (WHERE COLUMN_NAME = 'CUST_CITY') AS city,
           arg_max(NEW_VALUE, CHANGE_SEQ) FILTER (WHERE COLUMN_NAME = 'CUST_STATE') AS state,
           arg_max(NEW_VALUE, CHANGE_SEQ) FILTER (WHERE COLUMN_NAME = 'CUST_ZIP') AS zip,
           arg_max(NEW_VALUE, CHANGE_SEQ) FILTER (WHERE COLUMN_NAME = 'CREDIT_CARD_NO') AS card
    FROM tx t JOIN known_edits e ON e.SSN = t.CUST_SSN AND e.REQUESTED_AT < CAST(t.TRANSACTION_DATE AS TIMESTAMP)
    GROUP BY t.TRANSACTION_ID
)
SELECT t.TRANSACTION_ID, t.CUST_SSN, t.CREDIT_CARD_NO, t.TRANSACTION_DATE, t.TRANSACTION_VALUE,
       coalesce(d.city, c.CUST_CITY) AS CUST_CITY, coalesce(d.state, c.CUST_STATE) AS CUST_STATE,
       CASE WHEN d.zip IS NULL THEN c.CUST_ZIP ELSE CAST(d.zip AS INTEGER) END AS CUST_ZIP,
       coalesce(d.card, c.CREDIT_CARD_NO) AS card_on_file
FROM tx t JOIN customers c ON c.SSN = t.CUST_SSN LEFT JOIN details d USING (TRANSACTION_ID)
WHERE t.TRANSACTION_DATE IS NOT NULL
