-- Each name lookup resolved to one customer; the last four SSN digits separate namesakes.
WITH candidates AS (
    SELECT l.REQUEST_ID, l.SSN_LAST4, c.SSN,
           regexp_full_match(coalesce(l.SSN_LAST4, ''), '[0-9]{4}') AND lpad(CAST(c.SSN % 10000 AS VARCHAR), 4, '0') = l.SSN_LAST4 AS keeps
    FROM name_lookups l LEFT JOIN customers c
      ON lower(strip_accents(l.FIRST_NAME)) = lower(strip_accents(c.FIRST_NAME))
     AND lower(strip_accents(l.MIDDLE_NAME)) = lower(strip_accents(c.MIDDLE_NAME))
     AND lower(strip_accents(l.LAST_NAME)) = lower(strip_accents(c.LAST_NAME))
),
per_request AS (
    SELECT REQUEST_ID, any_value(SSN_LAST4) AS SSN_LAST4, count(SSN) AS n, min(SSN) AS any_ssn,
           count(*) FILTER (WHERE keeps) AS kept, min(SSN) FILTER (WHERE keeps) AS kept_ssn
    FROM candidates GROUP BY REQUEST_ID
)
SELECT REQUEST_ID,
       CASE WHEN n = 0 THEN 'not_found' WHEN n = 1 THEN 'matched' WHEN SSN_LAST4 IS NULL THEN 'ambiguous'
            WHEN kept = 1 THEN 'matched' WHEN kept > 1 THEN 'ambiguous' ELSE 'not_found' END AS status,
       CASE WHEN n = 1 THEN any_ssn WHEN SSN_LAST4 IS NOT NULL AND kept = 1 THEN kept_ssn END AS SSN
FROM per_request
