-- Running money total per customer in date and transaction-ID order.
SELECT TRANSACTION_ID, CUST_SSN, TRANSACTION_DATE, TRANSACTION_VALUE,
       CAST(round(coalesce(sum(CAST(TRANSACTION_VALUE AS DECIMAL(18, 6))) OVER (
           PARTITION BY CUST_SSN ORDER BY TRANSACTION_DATE, TRANSACTION_ID ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0), 2) AS DOUBLE) AS running_total
FROM tx WHERE CUST_SSN IS NOT NULL AND TRANSACTION_DATE IS NOT NULL
