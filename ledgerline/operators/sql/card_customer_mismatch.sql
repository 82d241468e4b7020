-- Transactions made with a card other than the customer's card on file, with the card's holder.
SELECT t.TRANSACTION_ID, t.CUST_SSN, t.CREDIT_CARD_NO, c.CREDIT_CARD_NO AS customer_card_no,
       (SELECT min(h.SSN) FROM customers h WHERE h.CREDIT_CARD_NO = t.CREDIT_CARD_NO) AS card_holder_ssn
FROM tx t JOIN customers c ON t.CUST_SSN = c.SSN
WHERE t.CREDIT_CARD_NO IS NOT NULL AND t.CREDIT_CARD_NO IS DISTINCT FROM c.CREDIT_CARD_NO
