-- Rejection percentage among all married male applicants.
WITH c AS (
    SELECT CAST(count(*) FILTER (WHERE Married = 'Yes' AND Gender = 'Male') AS BIGINT) AS cohort_size,
           CAST(count(*) FILTER (WHERE Married = 'Yes' AND Gender = 'Male' AND Application_Status = 'N') AS BIGINT) AS hits
    FROM loans
)
SELECT cohort_size, hits,
       CASE WHEN cohort_size = 0 THEN NULL ELSE hits * 100.0 / cohort_size END AS pct,
       CASE WHEN cohort_size = 0 THEN NULL ELSE 100.0 - hits * 100.0 / cohort_size END AS complement_pct
FROM c
