-- Curated transactions whose branch or customer is null or unknown.
SELECT * FROM (
    SELECT TRANSACTION_ID, BRANCH_CODE, CUST_SSN,
           BRANCH_CODE IS NULL OR BRANCH_CODE NOT IN (SELECT BRANCH_CODE FROM branch_feed WHERE BRANCH_CODE IS NOT NULL) AS orphan_branch,
           CUST_SSN IS NULL OR CUST_SSN NOT IN (SELECT SSN FROM card_customer_feed WHERE SSN IS NOT NULL) AS orphan_customer
    FROM tx
) WHERE orphan_branch OR orphan_customer
