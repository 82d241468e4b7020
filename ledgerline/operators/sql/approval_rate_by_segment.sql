-- Approval percentage per applicant attribute value, among applications with a status.
WITH labelled AS (SELECT * FROM loans WHERE Application_Status IS NOT NULL),
long AS (
    SELECT 'Gender' AS dimension, Gender AS value, Application_Status FROM labelled
    UNION ALL SELECT 'Married', Married, Application_Status FROM labelled
    UNION ALL SELECT 'Dependents', Dependents, Application_Status FROM labelled
    UNION ALL SELECT 'Education', Education, Application_Status FROM labelled
    UNION ALL SELECT 'Self_Employed', Self_Employed, Application_Status FROM labelled
    UNION ALL SELECT 'Credit_History', Credit_History, Application_Status FROM labelled
    UNION ALL SELECT 'Property_Area', Property_Area, Application_Status FROM labelled
    UNION ALL SELECT 'Income', Income, Application_Status FROM labelled
)
SELECT dimension, value, CAST(count(*) AS BIGINT) AS applications,
       CAST(count(*) FILTER (WHERE Application_Status = 'Y') AS BIGINT) AS approved,
       count(*) FILTER (WHERE Application_Status = 'Y') * 100.0 / count(*) AS approval_pct
FROM long GROUP BY dimension, value
