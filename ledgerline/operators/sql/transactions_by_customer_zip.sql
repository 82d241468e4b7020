-- March 2018 transactions by customers living in ZIP 2108.
SELECT t.*
FROM tx t
WHERE t.YEAR_MONTH = 201803 AND t.CUST_SSN IN (SELECT SSN FROM customers WHERE CUST_ZIP = 2108)
ORDER BY t.TIMEID DESC, t.TRANSACTION_ID
