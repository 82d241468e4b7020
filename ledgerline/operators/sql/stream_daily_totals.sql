-- Per date: on-time transactions (earliest on-time landing per ID), their money total, and late rows.
WITH on_time AS (
    SELECT TRANSACTION_DATE, TRANSACTION_ID, TRANSACTION_VALUE FROM (
        SELECT *, row_number() OVER (PARTITION BY TRANSACTION_ID ORDER BY LANDED_AT) AS rn
        FROM dated_rows WHERE NOT late
    ) WHERE rn = 1
),
days AS (
    SELECT TRANSACTION_DATE, CAST(count(*) AS BIGINT) AS transaction_count,
           CAST(coalesce(round(sum(CAST(TRANSACTION_VALUE AS DECIMAL(18, 6))), 2), 0) AS DOUBLE) AS total_value
    FROM on_time GROUP BY TRANSACTION_DATE
),
late_days AS (SELECT TRANSACTION_DATE, CAST(count(*) AS BIGINT) AS late_rows FROM late_rows GROUP BY TRANSACTION_DATE)
SELECT coalesce(d.TRANSACTION_DATE, l.TRANSACTION_DATE) AS TRANSACTION_DATE,
       coalesce(d.transaction_count, 0) AS transaction_count, coalesce(d.total_value, 0) AS total_value,
       coalesce(l.late_rows, 0) AS late_rows
FROM days d FULL OUTER JOIN late_days l ON d.TRANSACTION_DATE = l.TRANSACTION_DATE
