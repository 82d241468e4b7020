-- Number of customers per non-null state of residence.
SELECT CUST_STATE, CAST(count(*) AS BIGINT) AS customer_count
FROM customers WHERE CUST_STATE IS NOT NULL GROUP BY CUST_STATE
ORDER BY customer_count DESC, CUST_STATE
