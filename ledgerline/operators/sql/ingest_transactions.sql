-- The curated transaction table: latest version per transaction ID.
SELECT * FROM tx
