-- Every version of every customer: the row on file, then one more for each accepted edit.
WITH edits AS (
    SELECT SSN AS customer_ssn, NULL AS CHANGE_SEQ, NULL AS COLUMN_NAME, NULL AS NEW_VALUE FROM customers
    UNION ALL SELECT SSN, CHANGE_SEQ, COLUMN_NAME, NEW_VALUE FROM validated_changes WHERE status = 'accepted'
)
SELECT e.customer_ssn, CAST(row_number() OVER so_far AS INTEGER) AS version, e.CHANGE_SEQ AS from_seq,
       lead(e.CHANGE_SEQ) OVER (PARTITION BY e.customer_ssn ORDER BY e.CHANGE_SEQ NULLS FIRST) AS to_seq,
       coalesce(last_value(CASE WHEN e.COLUMN_NAME = 'CREDIT_CARD_NO' THEN e.NEW_VALUE END IGNORE NULLS) OVER so_far, c.CREDIT_CARD_NO) AS CREDIT_CARD_NO,
       coalesce(last_value(CASE WHEN e.COLUMN_NAME = 'CUST_CITY' THEN e.NEW_VALUE END IGNORE NULLS) OVER so_far, c.CUST_CITY) AS CUST_CITY,
       coalesce(last_value(CASE WHEN e.COLUMN_NAME = 'CUST_COUNTRY' THEN e.NEW_VALUE END IGNORE NULLS) OVER so_far, c.CUST_COUNTRY) AS CUST_COUNTRY,
       coalesce(last_value(CASE WHEN e.COLUMN_NAME = 'CUST_EMAIL' THEN e.NEW_VALUE END IGNORE NULLS) OVER so_far, c.CUST_EMAIL) AS CUST_EMAIL,
       coalesce(last_value(CASE WHEN e.COLUMN_NAME = 'CUST_PHONE' THEN e.NEW_VALUE END IGNORE NULLS) OVER so_far, c.CUST_PHONE) AS CUST_PHONE,
       coalesce(last_value(CASE WHEN e.COLUMN_NAME = 'CUST_STATE' THEN e.NEW_VALUE END IGNORE NULLS) OVER so_far, c.CUST_STATE) AS CUST_STATE,
       coalesce(TRY_CAST(last_value(CASE WHEN e.COLUMN_NAME = 'CUST_ZIP' THEN e.NEW_VALUE END IGNORE NULLS) OVER so_far AS INTEGER), c.CUST_ZIP) AS CUST_ZIP,
       coalesce(last_value(CASE WHEN e.COLUMN_NAME = 'FIRST_NAME' THEN e.NEW_VALUE END IGNORE NULLS) OVER so_far, c.FIRST_NAME) AS FIRST_NAME,
       coalesce(last_value(CASE WHEN e.COLUMN_NAME = 'LAST_NAME' THEN e.NEW_VALUE END IGNORE NULLS) OVER so_far, c.LAST_NAME) AS LAST_NAME,
       coalesce(CAST(TRY_CAST(last_value(CASE WHEN e.COLUMN_NAME = 'LAST_UPDATED' THEN e.NEW_VALUE END IGNORE NULLS) OVER so_far AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP), c.LAST_UPDATED) AS LAST_UPDATED,
       coalesce(last_value(CASE WHEN e.COLUMN_NAME = 'MIDDLE_NAME' THEN e.NEW_VALUE END IGNORE NULLS) OVER so_far, c.MIDDLE_NAME) AS MIDDLE_NAME,
       coalesce(TRY_CAST(last_value(CASE WHEN e.COLUMN_NAME = 'SSN' THEN e.NEW_VALUE END IGNORE NULLS) OVER so_far AS INTEGER), c.SSN) AS SSN,
       coalesce(last_value(CASE WHEN e.COLUMN_NAME = 'FULL_STREET_ADDRESS' THEN e.NEW_VALUE END IGNORE NULLS) OVER so_far, c.FULL_STREET_ADDRESS) AS FULL_STREET_ADDRESS
FROM edits e JOIN customers c ON c.SSN = e.customer_ssn
WINDOW so_far AS (PARTITION BY e.customer_ssn ORDER BY e.CHANGE_SEQ NULLS FIRST ROWS UNBOUNDED PRECEDING)
