-- Rows written per curated card table.
SELECT 'branches' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM branches
UNION ALL SELECT 'transactions', count(*) FROM tx
UNION ALL SELECT 'customers', count(*) FROM customers
