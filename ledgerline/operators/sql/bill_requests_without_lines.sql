-- Bill requests for which the card has no transaction in the month.
SELECT * FROM bill_requests r
WHERE NOT EXISTS (
    SELECT 1 FROM tx t WHERE t.CREDIT_CARD_NO = r.CREDIT_CARD_NO AND substr(t.TIMEID, 1, 6) = printf('%04d%02d', r.BILL_YEAR, r.BILL_MONTH)
)
