-- Per branch and month: distinct customers on file and how many live in another state than the branch.
WITH visits AS (
    SELECT DISTINCT BRANCH_CODE, YEAR_MONTH, CUST_SSN AS SSN FROM tx
    WHERE BRANCH_CODE IS NOT NULL AND YEAR_MONTH IS NOT NULL AND CUST_SSN IS NOT NULL
),
homes AS (SELECT SSN, any_value(upper(CUST_STATE)) AS home FROM customers GROUP BY SSN)
SELECT v.BRANCH_CODE, v.YEAR_MONTH, CAST(count(*) AS BIGINT) AS customer_count,
       CAST(count(*) FILTER (WHERE coalesce(h.home <> upper(b.BRANCH_STATE), false)) AS BIGINT) AS out_of_state_customers,
       count(*) FILTER (WHERE coalesce(h.home <> upper(b.BRANCH_STATE), false)) * 100.0 / count(*) AS out_of_state_pct
FROM visits v JOIN homes h ON v.SSN = h.SSN JOIN branches b ON v.BRANCH_CODE = b.BRANCH_CODE
GROUP BY v.BRANCH_CODE, v.YEAR_MONTH
