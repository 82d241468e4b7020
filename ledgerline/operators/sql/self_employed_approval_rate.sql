-- Approval percentage among self-employed applicants with a status.
WITH c AS (
    SELECT CAST(count(*) FILTER (WHERE Self_Employed = 'Yes' AND Application_Status IS NOT NULL) AS BIGINT) AS cohort_size,
           CAST(count(*) FILTER (WHERE Self_Employed = 'Yes' AND Application_Status = 'Y') AS BIGINT) AS hits
    FROM loans
)
SELECT cohort_size, hits,
       CASE WHEN cohort_size = 0 THEN NULL ELSE hits * 100.0 / cohort_size END AS pct,
       CASE WHEN cohort_size = 0 THEN NULL ELSE 100.0 - hits * 100.0 / cohort_size END AS complement_pct
FROM c
