-- Per customer and active month: spend, previous active month, its spend and the change.
WITH monthly AS (
    SELECT CUST_SSN, YEAR_MONTH, CAST(coalesce(round(sum(CAST(TRANSACTION_VALUE AS DECIMAL(18, 6))), 2), 0) AS DOUBLE) AS total_value
    FROM tx WHERE CUST_SSN IS NOT NULL AND YEAR_MONTH IS NOT NULL GROUP BY CUST_SSN, YEAR_MONTH
)
SELECT CUST_SSN, YEAR_MONTH, total_value,
       lag(YEAR_MONTH) OVER w AS previous_month,
       lag(total_value) OVER w AS previous_total,
       round(total_value - lag(total_value) OVER w, 2) AS change
FROM monthly WINDOW w AS (PARTITION BY CUST_SSN ORDER BY YEAR_MONTH)
