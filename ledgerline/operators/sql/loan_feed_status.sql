-- Every loan API fetch with whether it returned HTTP 200.
SELECT page_id, url, status_code, coalesce(status_code = 200, false) AS ok FROM loan_feed_pages
