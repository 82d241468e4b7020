-- The curated transaction table the streaming ingestion converges to.
SELECT * FROM tx
