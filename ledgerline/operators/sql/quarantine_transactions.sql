-- Raw transaction rows breaking a blocking validation rule, with the rules broken in report order.
WITH flagged AS (
    SELECT f.*,
           f.YEAR IS NULL OR f.MONTH IS NULL OR f.DAY IS NULL AS null_date_part,
           f.YEAR IS NOT NULL AND f.MONTH IS NOT NULL AND f.DAY IS NOT NULL
               AND TRY_STRPTIME(CAST(f.YEAR AS VARCHAR) || '-' || CAST(f.MONTH AS VARCHAR) || '-' || CAST(f.DAY AS VARCHAR), '%Y-%m-%d') IS NULL AS invalid_date,
           f.CUST_SSN IS NOT NULL AND f.CUST_SSN NOT IN (SELECT SSN FROM card_customer_feed WHERE SSN IS NOT NULL) AS unknown_customer,
           f.BRANCH_CODE IS NOT NULL AND f.BRANCH_CODE NOT IN (SELECT BRANCH_CODE FROM branch_feed WHERE BRANCH_CODE IS NOT NULL) AS unknown_branch
    FROM card_txn_feed f
),
reasoned AS (
    SELECT TRANSACTION_ID, CREDIT_CARD_NO, CUST_SSN, BRANCH_CODE, YEAR, MONTH, DAY, TRANSACTION_TYPE, TRANSACTION_VALUE, timezone('UTC', LANDED_AT) AS LANDED_AT,
           list_filter([CASE WHEN null_date_part THEN 'null_date_part' END,
                        CASE WHEN invalid_date THEN 'invalid_date' END,
                        CASE WHEN TRANSACTION_VALUE IS NULL THEN 'null_value' END,
                        CASE WHEN TRANSACTION_TYPE IS NULL THEN 'null_type' END,
                        CASE WHEN CUST_SSN IS NULL THEN 'null_customer' END,
                        CASE WHEN unknown_customer THEN 'unknown_customer' END,
                        CASE WHEN BRANCH_CODE IS NULL THEN 'null_branch' END,
                        CASE WHEN unknown_branch THEN 'unknown_branch' END,
                        CASE WHEN CREDIT_CARD_NO IS NULL THEN 'null_card' END], lambda r: r IS NOT NULL) AS reasons
    FROM flagged
)
SELECT * FROM reasoned WHERE len(reasons) > 0
