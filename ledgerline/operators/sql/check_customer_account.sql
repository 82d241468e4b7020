-- The account of the smallest SSN that has namesakes (or, without any, that has a full name), found again by name and last digits.
WITH named AS (
    SELECT *, lower(strip_accents(FIRST_NAME)) || '|' || lower(strip_accents(MIDDLE_NAME)) || '|' || lower(strip_accents(LAST_NAME)) AS name
    FROM customers
),
asked AS (
    SELECT name, SSN FROM named JOIN (SELECT name, count(*) AS n FROM named WHERE name IS NOT NULL GROUP BY name) USING (name)
    ORDER BY n = 1, SSN LIMIT 1
),
candidates AS (
    SELECT c.*, count(*) OVER () AS n, c.SSN % 10000 = a.SSN % 10000 AS keeps FROM named c JOIN asked a USING (name)
),
remaining AS (SELECT *, count(*) OVER () AS n_left FROM candidates WHERE n = 1 OR keeps)
SELECT * EXCLUDE (name, n, keeps, n_left) FROM remaining WHERE n_left = 1
