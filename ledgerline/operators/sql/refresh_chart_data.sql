-- The bars and slices of the seven standard charts.
WITH bars AS (
    SELECT 'value_by_type' AS chart, TRANSACTION_TYPE AS label, 0 AS number, CAST(coalesce(round(sum(CAST(TRANSACTION_VALUE AS DECIMAL(18, 6))), 2), 0) AS DOUBLE) AS value
    FROM tx WHERE TRANSACTION_TYPE IS NOT NULL GROUP BY TRANSACTION_TYPE
    UNION ALL
    SELECT 'customers_by_state', CUST_STATE, 0, CAST(count(*) AS DOUBLE) FROM customers WHERE CUST_STATE IS NOT NULL GROUP BY CUST_STATE
    UNION ALL
    SELECT 'top_customers', CAST(CUST_SSN AS VARCHAR), CUST_SSN, CAST(coalesce(round(sum(CAST(TRANSACTION_VALUE AS DECIMAL(18, 6))), 2), 0) AS DOUBLE) FROM tx WHERE CUST_SSN IS NOT NULL GROUP BY CUST_SSN
    UNION ALL
    SELECT 'top_months', substr(TIMEID, 1, 6), 0, CAST(coalesce(round(sum(CAST(TRANSACTION_VALUE AS DECIMAL(18, 6))), 2), 0) AS DOUBLE) FROM tx WHERE TIMEID IS NOT NULL GROUP BY substr(TIMEID, 1, 6)
    UNION ALL
    SELECT 'top_branches_for_type', CAST(BRANCH_CODE AS VARCHAR), BRANCH_CODE, CAST(coalesce(round(sum(CAST(TRANSACTION_VALUE AS DECIMAL(18, 6))), 2), 0) AS DOUBLE)
    FROM tx WHERE TRANSACTION_TYPE = 'Healthcare' AND BRANCH_CODE IS NOT NULL GROUP BY BRANCH_CODE
),
ranked AS (
    SELECT chart, CAST(row_number() OVER (PARTITION BY chart ORDER BY value DESC, number, label) AS INTEGER) AS position, label, value FROM bars
),
rates AS (
    SELECT count(*) FILTER (WHERE Self_Employed = 'Yes' AND Application_Status = 'Y') * 100.0
               / nullif(count(*) FILTER (WHERE Self_Employed = 'Yes' AND Application_Status IS NOT NULL), 0) AS approved,
           count(*) FILTER (WHERE Married = 'Yes' AND Gender = 'Male' AND Application_Status = 'N') * 100.0
               / nullif(count(*) FILTER (WHERE Married = 'Yes' AND Gender = 'Male'), 0) AS rejected
    FROM loans
)
SELECT * FROM ranked
WHERE position <= CASE chart WHEN 'top_months' THEN 3 WHEN 'top_customers' THEN 10 WHEN 'top_branches_for_type' THEN 10 ELSE position END
UNION ALL SELECT 'self_employed_approval_rate', 1, 'Approved', approved FROM rates
UNION ALL SELECT 'self_employed_approval_rate', 2, 'Not Approved', 100.0 - approved FROM rates
UNION ALL SELECT 'married_male_rejection_rate', 1, 'Rejected', rejected FROM rates
UNION ALL SELECT 'married_male_rejection_rate', 2, 'Approved', 100.0 - rejected FROM rates
