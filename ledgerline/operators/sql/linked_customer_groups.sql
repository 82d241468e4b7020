-- Customers connected over shared cards, by following every link.
WITH RECURSIVE holders AS (
    SELECT SSN, CREDIT_CARD_NO FROM customers WHERE SSN IS NOT NULL AND CREDIT_CARD_NO IS NOT NULL
    UNION SELECT CUST_SSN, CREDIT_CARD_NO FROM tx WHERE CUST_SSN IS NOT NULL AND CREDIT_CARD_NO IS NOT NULL
),
shared AS (SELECT CREDIT_CARD_NO FROM holders GROUP BY CREDIT_CARD_NO HAVING count(*) > 1),
links AS (
    SELECT DISTINCT a.SSN AS a, b.SSN AS b FROM holders a JOIN holders b USING (CREDIT_CARD_NO) WHERE a.SSN <> b.SSN
),
reached AS (
    SELECT a AS SSN, a AS other FROM links
    UNION SELECT r.SSN, l.b FROM reached r JOIN links l ON l.a = r.other
),
members AS (SELECT SSN, min(other) AS group_id, count(DISTINCT other) AS group_size FROM reached GROUP BY SSN)
SELECT m.SSN, m.group_id, m.group_size,
       (SELECT count(DISTINCT h.CREDIT_CARD_NO) FROM holders h JOIN shared USING (CREDIT_CARD_NO) JOIN members o ON o.SSN = h.SSN
        WHERE o.group_id = m.group_id) AS shared_cards
FROM members m
