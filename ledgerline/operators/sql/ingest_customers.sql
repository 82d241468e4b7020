-- The curated customer table.
SELECT * FROM customers
