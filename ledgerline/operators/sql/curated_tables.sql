-- Curated tables rebuilt in plain SQL from the raw feeds: the independent statement of
-- the cleaning rules that the Spark jobs are checked against.
branches AS (
    SELECT BRANCH_CITY,
           TRY_CAST(BRANCH_CODE AS INTEGER) AS BRANCH_CODE,
           BRANCH_NAME,
           '(' || substr(BRANCH_PHONE, 1, 3) || ')' || substr(BRANCH_PHONE, 4, 3) || '-' || substr(BRANCH_PHONE, 7, 4) AS BRANCH_PHONE,
           BRANCH_STATE,
           BRANCH_STREET,
           CASE WHEN BRANCH_ZIP IS NULL THEN 99999
                WHEN regexp_full_match(trim(BRANCH_ZIP), '[+-]?[0-9]+') THEN TRY_CAST(trim(BRANCH_ZIP) AS INTEGER)
           END AS BRANCH_ZIP,
           CAST(TRY_CAST(LAST_UPDATED AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS LAST_UPDATED
    FROM branch_feed
),
tx_latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY TRANSACTION_ID ORDER BY LANDED_AT DESC) AS rn
        FROM card_txn_feed
    ) WHERE rn = 1
),
tx_keyed AS (
    SELECT *, CAST(YEAR AS VARCHAR) || lpad(CAST(MONTH AS VARCHAR), 2, '0') || lpad(CAST(DAY AS VARCHAR), 2, '0') AS TIMEID
    FROM tx_latest
),
tx AS (
    SELECT TRY_CAST(BRANCH_CODE AS INTEGER) AS BRANCH_CODE,
           CREDIT_CARD_NO,
           TRY_CAST(CUST_SSN AS INTEGER) AS CUST_SSN,
           TRANSACTION_ID,
           TRANSACTION_TYPE,
           TRANSACTION_VALUE,
           TIMEID,
           CAST(TRY_STRPTIME(TIMEID, '%Y%m%d') AS DATE) AS TRANSACTION_DATE,
           TRY_CAST(substr(TIMEID, 1, 6) AS INTEGER) AS YEAR_MONTH
    FROM tx_keyed
),
customers AS (
    SELECT CREDIT_CARD_NO,
           CUST_CITY,
           CUST_COUNTRY,
           CUST_EMAIL,
           '(' || (['123', '456', '789'])[CAST(('0x' || substr(md5('42:' || coalesce(CAST(SSN AS VARCHAR), '')), 1, 8)) AS BIGINT) % 3 + 1]
               || ')' || substr(CUST_PHONE, 1, 3) || '-' || substr(CUST_PHONE, 4, 4) AS CUST_PHONE,
           CUST_STATE,
           CASE WHEN regexp_full_match(trim(CUST_ZIP), '[+-]?[0-9]+') THEN TRY_CAST(trim(CUST_ZIP) AS INTEGER) END AS CUST_ZIP,
           array_to_string(list_transform(string_split(lower(FIRST_NAME), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS FIRST_NAME,
           array_to_string(list_transform(string_split(lower(LAST_NAME), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS LAST_NAME,
           CAST(TRY_CAST(LAST_UPDATED AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS LAST_UPDATED,
           lower(MIDDLE_NAME) AS MIDDLE_NAME,
           TRY_CAST(SSN AS INTEGER) AS SSN,
           APT_NO || ', ' || STREET_NAME AS FULL_STREET_ADDRESS
    FROM card_customer_feed
),
loan_fetches AS (
    SELECT * FROM (
        SELECT body, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn
        FROM loan_feed_pages
        WHERE status_code = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'
    ) WHERE rn = 1
),
loans AS (
    SELECT unnest(from_json(body, '[{"Application_ID": "VARCHAR", "Gender": "VARCHAR", "Married": "VARCHAR",
                                     "Dependents": "VARCHAR", "Education": "VARCHAR", "Self_Employed": "VARCHAR",
                                     "Credit_History": "VARCHAR", "Property_Area": "VARCHAR", "Income": "VARCHAR",
                                     "Application_Status": "VARCHAR"}]'), recursive := true)
    FROM loan_fetches
),
validated_changes AS (
    SELECT e.CHANGE_SEQ, e.SSN, e.COLUMN_NAME, e.NEW_VALUE,
           CASE WHEN e.SSN IS NULL OR e.SSN NOT IN (SELECT SSN FROM card_customer_feed WHERE SSN IS NOT NULL) THEN 'unknown_customer'
                WHEN e.COLUMN_NAME NOT IN ('CREDIT_CARD_NO', 'CUST_CITY', 'CUST_COUNTRY', 'CUST_EMAIL', 'CUST_PHONE', 'CUST_STATE',
                                           'CUST_ZIP', 'FIRST_NAME', 'LAST_NAME', 'LAST_UPDATED', 'MIDDLE_NAME', 'SSN',
                                           'FULL_STREET_ADDRESS') THEN 'unknown_column'
                WHEN e.NEW_VALUE IS NULL THEN 'invalid_value'
                WHEN e.COLUMN_NAME IN ('SSN', 'CUST_ZIP')
                     AND NOT (regexp_full_match(e.NEW_VALUE, '[+-]?[0-9]+') AND TRY_CAST(e.NEW_VALUE AS INTEGER) IS NOT NULL) THEN 'invalid_value'
                WHEN e.COLUMN_NAME = 'LAST_UPDATED'
                     AND NOT (regexp_full_match(e.NEW_VALUE, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?')
                              AND TRY_CAST(e.NEW_VALUE AS TIMESTAMPTZ) IS NOT NULL) THEN 'invalid_value'
                ELSE 'accepted' END AS status
    FROM customer_edits e
),
winning_edits AS (
    SELECT SSN, COLUMN_NAME, max(CHANGE_SEQ) AS CHANGE_SEQ, arg_max(NEW_VALUE, CHANGE_SEQ) AS new_value,
           CAST(count(*) - 1 AS BIGINT) AS edits_overridden
    FROM validated_changes WHERE status = 'accepted' GROUP BY SSN, COLUMN_NAME
),
edits_wide AS (
    SELECT SSN,
           max(new_value) FILTER (WHERE COLUMN_NAME = 'CREDIT_CARD_NO') AS CREDIT_CARD_NO,
           max(new_value) FILTER (WHERE COLUMN_NAME = 'CUST_CITY') AS CUST_CITY,
           max(new_value) FILTER (WHERE COLUMN_NAME = 'CUST_COUNTRY') AS CUST_COUNTRY,
           max(new_value) FILTER (WHERE COLUMN_NAME = 'CUST_EMAIL') AS CUST_EMAIL,
           max(new_value) FILTER (WHERE COLUMN_NAME = 'CUST_PHONE') AS CUST_PHONE,
           max(new_value) FILTER (WHERE COLUMN_NAME = 'CUST_STATE') AS CUST_STATE,
           max(new_value) FILTER (WHERE COLUMN_NAME = 'CUST_ZIP') AS CUST_ZIP,
           max(new_value) FILTER (WHERE COLUMN_NAME = 'FIRST_NAME') AS FIRST_NAME,
           max(new_value) FILTER (WHERE COLUMN_NAME = 'LAST_NAME') AS LAST_NAME,
           max(new_value) FILTER (WHERE COLUMN_NAME = 'LAST_UPDATED') AS LAST_UPDATED,
           max(new_value) FILTER (WHERE COLUMN_NAME = 'MIDDLE_NAME') AS MIDDLE_NAME,
           max(new_value) FILTER (WHERE COLUMN_NAME = 'SSN') AS SSN_NEW,
           max(new_value) FILTER (WHERE COLUMN_NAME = 'FULL_STREET_ADDRESS') AS FULL_STREET_ADDRESS
    FROM winning_edits GROUP BY SSN
),
customers_after_edits AS (
    SELECT coalesce(w.CREDIT_CARD_NO, c.CREDIT_CARD_NO) AS CREDIT_CARD_NO,
           coalesce(w.CUST_CITY, c.CUST_CITY) AS CUST_CITY,
           coalesce(w.CUST_COUNTRY, c.CUST_COUNTRY) AS CUST_COUNTRY,
           coalesce(w.CUST_EMAIL, c.CUST_EMAIL) AS CUST_EMAIL,
           coalesce(w.CUST_PHONE, c.CUST_PHONE) AS CUST_PHONE,
           coalesce(w.CUST_STATE, c.CUST_STATE) AS CUST_STATE,
           CASE WHEN w.CUST_ZIP IS NOT NULL THEN TRY_CAST(w.CUST_ZIP AS INTEGER) ELSE c.CUST_ZIP END AS CUST_ZIP,
           coalesce(w.FIRST_NAME, c.FIRST_NAME) AS FIRST_NAME,
           coalesce(w.LAST_NAME, c.LAST_NAME) AS LAST_NAME,
           CASE WHEN w.LAST_UPDATED IS NOT NULL THEN CAST(TRY_CAST(w.LAST_UPDATED AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP)
                ELSE c.LAST_UPDATED END AS LAST_UPDATED,
           coalesce(w.MIDDLE_NAME, c.MIDDLE_NAME) AS MIDDLE_NAME,
           CASE WHEN w.SSN_NEW IS NOT NULL THEN TRY_CAST(w.SSN_NEW AS INTEGER) ELSE c.SSN END AS SSN,
           coalesce(w.FULL_STREET_ADDRESS, c.FULL_STREET_ADDRESS) AS FULL_STREET_ADDRESS
    FROM customers c LEFT JOIN edits_wide w ON CAST(c.SSN AS BIGINT) = w.SSN
),
dated_rows AS (
    SELECT TRANSACTION_ID, TRANSACTION_VALUE, LANDED_AT, TRANSACTION_DATE,
           epoch(LANDED_AT) >= epoch(CAST(TRANSACTION_DATE AS TIMESTAMP)) + 8 * 86400 AS late,
           CAST(floor((epoch(LANDED_AT) - epoch(CAST(TRANSACTION_DATE AS TIMESTAMP))) / 86400) AS INTEGER) AS delay_days
    FROM (
        SELECT TRANSACTION_ID, TRANSACTION_VALUE, LANDED_AT,
               CAST(TRY_STRPTIME(CAST(YEAR AS VARCHAR) || lpad(CAST(MONTH AS VARCHAR), 2, '0') || lpad(CAST(DAY AS VARCHAR), 2, '0'), '%Y%m%d') AS DATE) AS TRANSACTION_DATE
        FROM card_txn_feed
    ) WHERE TRANSACTION_DATE IS NOT NULL
),
late_rows AS (SELECT * FROM dated_rows WHERE late)
