-- Customers sharing a full name (ignoring case and accents) with another customer.
WITH named AS (
    SELECT SSN, lower(strip_accents(FIRST_NAME)) AS f, lower(strip_accents(MIDDLE_NAME)) AS m, lower(strip_accents(LAST_NAME)) AS l
    FROM customers WHERE FIRST_NAME IS NOT NULL AND MIDDLE_NAME IS NOT NULL AND LAST_NAME IS NOT NULL
),
groups AS (
    SELECT f, m, l, min(SSN) AS group_id, CAST(count(*) AS BIGINT) AS group_size FROM named GROUP BY f, m, l HAVING count(*) > 1
)
SELECT n.SSN, g.group_id, g.group_size FROM named n JOIN groups g USING (f, m, l)
