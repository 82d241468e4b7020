-- Cards used on one day at branches in two or more states.
SELECT t.CREDIT_CARD_NO, t.TRANSACTION_DATE, list_sort(list(DISTINCT upper(b.BRANCH_STATE))) AS states,
       CAST(count(*) AS BIGINT) AS transaction_count,
       CAST(coalesce(round(sum(CAST(t.TRANSACTION_VALUE AS DECIMAL(18, 6))), 2), 0) AS DOUBLE) AS total_value
FROM tx t JOIN branches b USING (BRANCH_CODE)
WHERE t.CREDIT_CARD_NO IS NOT NULL AND t.TRANSACTION_DATE IS NOT NULL AND b.BRANCH_STATE IS NOT NULL
GROUP BY t.CREDIT_CARD_NO, t.TRANSACTION_DATE HAVING count(DISTINCT upper(b.BRANCH_STATE)) > 1
