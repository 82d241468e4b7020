-- Transactions of the customer of the lowest transaction ID, 2017-01-01 to 2018-12-31 by date key.
SELECT * FROM tx
WHERE CUST_SSN = (SELECT CUST_SSN FROM tx WHERE CUST_SSN IS NOT NULL ORDER BY TRANSACTION_ID LIMIT 1)
  AND TIMEID BETWEEN '20170101' AND '20181231'
ORDER BY TIMEID DESC, TRANSACTION_ID
