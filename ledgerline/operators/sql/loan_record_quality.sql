-- Per loan field: null rows and distinct non-null values.
SELECT 'Application_ID' AS field, CAST(count(*) - count(Application_ID) AS BIGINT) AS missing, CAST(count(DISTINCT Application_ID) AS BIGINT) AS distinct_values FROM loans
UNION ALL SELECT 'Gender', count(*) - count(Gender), count(DISTINCT Gender) FROM loans
UNION ALL SELECT 'Married', count(*) - count(Married), count(DISTINCT Married) FROM loans
UNION ALL SELECT 'Dependents', count(*) - count(Dependents), count(DISTINCT Dependents) FROM loans
UNION ALL SELECT 'Education', count(*) - count(Education), count(DISTINCT Education) FROM loans
UNION ALL SELECT 'Self_Employed', count(*) - count(Self_Employed), count(DISTINCT Self_Employed) FROM loans
UNION ALL SELECT 'Credit_History', count(*) - count(Credit_History), count(DISTINCT Credit_History) FROM loans
UNION ALL SELECT 'Property_Area', count(*) - count(Property_Area), count(DISTINCT Property_Area) FROM loans
UNION ALL SELECT 'Income', count(*) - count(Income), count(DISTINCT Income) FROM loans
UNION ALL SELECT 'Application_Status', count(*) - count(Application_Status), count(DISTINCT Application_Status) FROM loans
