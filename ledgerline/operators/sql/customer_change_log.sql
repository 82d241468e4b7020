-- Per edited cell: the winning accepted edit, how many it overrode and the old value.
SELECT x.SSN, x.COLUMN_NAME, x.CHANGE_SEQ, x.new_value, x.edits_overridden,
       CASE x.COLUMN_NAME
            WHEN 'CREDIT_CARD_NO' THEN c.CREDIT_CARD_NO WHEN 'CUST_CITY' THEN c.CUST_CITY
            WHEN 'CUST_COUNTRY' THEN c.CUST_COUNTRY WHEN 'CUST_EMAIL' THEN c.CUST_EMAIL
            WHEN 'CUST_PHONE' THEN c.CUST_PHONE WHEN 'CUST_STATE' THEN c.CUST_STATE
            WHEN 'CUST_ZIP' THEN CAST(c.CUST_ZIP AS VARCHAR) WHEN 'FIRST_NAME' THEN c.FIRST_NAME
            WHEN 'LAST_NAME' THEN c.LAST_NAME WHEN 'LAST_UPDATED' THEN strftime(c.LAST_UPDATED, '%Y-%m-%d %H:%M:%S')
            WHEN 'MIDDLE_NAME' THEN c.MIDDLE_NAME WHEN 'SSN' THEN CAST(c.SSN AS VARCHAR)
            WHEN 'FULL_STREET_ADDRESS' THEN c.FULL_STREET_ADDRESS END AS old_value
FROM winning_edits x LEFT JOIN customers c ON CAST(c.SSN AS BIGINT) = x.SSN
