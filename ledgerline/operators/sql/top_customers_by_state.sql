-- The three biggest-spending customers of each state of residence.
WITH spend AS (
    SELECT CUST_SSN AS SSN, CAST(coalesce(round(sum(CAST(TRANSACTION_VALUE AS DECIMAL(18, 6))), 2), 0) AS DOUBLE) AS total_value FROM tx WHERE CUST_SSN IS NOT NULL GROUP BY CUST_SSN
),
ranked AS (
    SELECT c.CUST_STATE, c.SSN, s.total_value,
           CAST(row_number() OVER (PARTITION BY c.CUST_STATE ORDER BY s.total_value DESC, c.SSN) AS INTEGER) AS rank
    FROM customers c JOIN spend s ON c.SSN = s.SSN
    WHERE c.CUST_STATE IS NOT NULL
)
SELECT * FROM ranked WHERE rank <= 3
