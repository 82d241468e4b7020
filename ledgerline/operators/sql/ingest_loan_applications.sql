-- The landed loan table.
SELECT * FROM loans
