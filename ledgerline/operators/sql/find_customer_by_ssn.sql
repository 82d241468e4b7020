-- The customer with the smallest SSN on file.
SELECT * FROM customers WHERE SSN = (SELECT min(SSN) FROM card_customer_feed)
