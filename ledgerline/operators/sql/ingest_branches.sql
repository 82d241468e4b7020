-- The curated branch table.
SELECT * FROM branches
