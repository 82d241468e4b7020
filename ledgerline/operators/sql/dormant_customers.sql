-- Customers with no transaction at all.
SELECT * FROM customers c WHERE NOT EXISTS (SELECT 1 FROM tx t WHERE t.CUST_SSN = c.SSN)
