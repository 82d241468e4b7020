-- The customer snapshot after applying the winning accepted edit of every cell.
SELECT * FROM customers_after_edits
