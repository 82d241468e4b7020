-- Approval percentage per pair of applicant attributes and their values, among applications with a status.
WITH labelled AS (SELECT *, row_number() OVER () AS row FROM loans WHERE Application_Status IS NOT NULL),
long AS (
    SELECT row, 1 AS place, 'Gender' AS dimension, Gender AS value, Application_Status FROM labelled
    UNION ALL SELECT row, 2, 'Married', Married, Application_Status FROM labelled
    UNION ALL SELECT row, 3, 'Dependents', Dependents, Application_Status FROM labelled
    UNION ALL SELECT row, 4, 'Education', Education, Application_Status FROM labelled
    UNION ALL SELECT row, 5, 'Self_Employed', Self_Employed, Application_Status FROM labelled
    UNION ALL SELECT row, 6, 'Credit_History', Credit_History, Application_Status FROM labelled
    UNION ALL SELECT row, 7, 'Property_Area', Property_Area, Application_Status FROM labelled
    UNION ALL SELECT row, 8, 'Income', Income, Application_Status FROM labelled
)
SELECT a.dimension AS dimension_1, a.value AS value_1, b.dimension AS dimension_2, b.value AS value_2,
       CAST(count(*) AS BIGINT) AS applications,
       CAST(count(*) FILTER (WHERE a.Application_Status = 'Y') AS BIGINT) AS approved,
       count(*) FILTER (WHERE a.Application_Status = 'Y') * 100.0 / count(*) AS approval_pct
FROM long a JOIN long b ON a.row = b.row AND a.place < b.place
GROUP BY ALL
