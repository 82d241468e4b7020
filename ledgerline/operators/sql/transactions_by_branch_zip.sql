-- March 2018 transactions at branches with ZIP 2108, with the branch columns.
SELECT t.*, b.BRANCH_CITY, b.BRANCH_NAME, b.BRANCH_PHONE, b.BRANCH_STATE, b.BRANCH_STREET, b.BRANCH_ZIP, b.LAST_UPDATED
FROM tx t JOIN branches b ON t.BRANCH_CODE = b.BRANCH_CODE
WHERE t.YEAR_MONTH = 201803 AND t.TIMEID IS NOT NULL AND b.BRANCH_ZIP = 2108
ORDER BY t.TIMEID DESC, t.TRANSACTION_ID
