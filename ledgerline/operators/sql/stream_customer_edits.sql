-- The customer table after the streamed edits: the same as applying them in one batch.
SELECT * FROM customers_after_edits
