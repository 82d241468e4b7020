-- Fetches that yield no records, the reason, and whether a later usable fetch replaced them.
WITH flagged AS (
    SELECT page_id, url, fetched_at, status_code,
           coalesce(status_code = 200 AND json_valid(body) AND json_type(body) = 'ARRAY', false) AS usable
    FROM loan_feed_pages
)
SELECT f.page_id, f.url, f.status_code,
       CASE WHEN f.status_code IS NULL THEN 'transport_error' WHEN f.status_code <> 200 THEN 'http_error' ELSE 'malformed_body' END AS reason,
       EXISTS (SELECT 1 FROM flagged g WHERE g.url = f.url AND g.usable AND g.fetched_at > f.fetched_at) AS superseded
FROM flagged f WHERE NOT f.usable
