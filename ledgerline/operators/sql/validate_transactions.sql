-- How many raw transaction rows break each validation rule.
WITH flagged AS (
    SELECT f.*,
           f.YEAR IS NULL OR f.MONTH IS NULL OR f.DAY IS NULL AS null_date_part,
           f.YEAR IS NOT NULL AND f.MONTH IS NOT NULL AND f.DAY IS NOT NULL
               AND TRY_STRPTIME(CAST(f.YEAR AS VARCHAR) || '-' || CAST(f.MONTH AS VARCHAR) || '-' || CAST(f.DAY AS VARCHAR), '%Y-%m-%d') IS NULL AS invalid_date,
           f.CUST_SSN IS NOT NULL AND f.CUST_SSN NOT IN (SELECT SSN FROM card_customer_feed WHERE SSN IS NOT NULL) AS unknown_customer,
           f.BRANCH_CODE IS NOT NULL AND f.BRANCH_CODE NOT IN (SELECT BRANCH_CODE FROM branch_feed WHERE BRANCH_CODE IS NOT NULL) AS unknown_branch
    FROM card_txn_feed f
),
dup AS (SELECT TRANSACTION_ID, count(*) AS n FROM card_txn_feed GROUP BY TRANSACTION_ID)
SELECT 'duplicate_id' AS rule, CAST(coalesce((SELECT sum(n) FROM dup WHERE n > 1), 0) AS BIGINT) AS failing_rows
UNION ALL SELECT 'null_date_part', count(*) FILTER (WHERE null_date_part) FROM flagged
UNION ALL SELECT 'invalid_date', count(*) FILTER (WHERE invalid_date) FROM flagged
UNION ALL SELECT 'null_value', count(*) FILTER (WHERE TRANSACTION_VALUE IS NULL) FROM flagged
UNION ALL SELECT 'negative_value', count(*) FILTER (WHERE TRANSACTION_VALUE < 0) FROM flagged
UNION ALL SELECT 'null_type', count(*) FILTER (WHERE TRANSACTION_TYPE IS NULL) FROM flagged
UNION ALL SELECT 'null_customer', count(*) FILTER (WHERE CUST_SSN IS NULL) FROM flagged
UNION ALL SELECT 'unknown_customer', count(*) FILTER (WHERE unknown_customer) FROM flagged
UNION ALL SELECT 'null_branch', count(*) FILTER (WHERE BRANCH_CODE IS NULL) FROM flagged
UNION ALL SELECT 'unknown_branch', count(*) FILTER (WHERE unknown_branch) FROM flagged
UNION ALL SELECT 'null_card', count(*) FILTER (WHERE CREDIT_CARD_NO IS NULL) FROM flagged
