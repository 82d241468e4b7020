-- Applications on more than one landed row, with copies and distinct versions.
SELECT Application_ID, CAST(sum(n) AS BIGINT) AS copies, CAST(count(*) AS BIGINT) AS versions
FROM (
    SELECT Application_ID, Gender, Married, Dependents, Education, Self_Employed, Credit_History, Property_Area,
           Income, Application_Status, count(*) AS n
    FROM loans WHERE Application_ID IS NOT NULL
    GROUP BY ALL
) GROUP BY Application_ID HAVING sum(n) > 1
