-- Rows landing eight or more days after their transaction date's midnight (UTC).
SELECT TRANSACTION_ID, TRANSACTION_DATE, timezone('UTC', LANDED_AT) AS LANDED_AT, delay_days FROM late_rows
