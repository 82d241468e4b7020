-- Bills as issued on the 8th of the next month against bills as they stand, where they differ.
WITH bills AS (
    SELECT DISTINCT CREDIT_CARD_NO, TRY_CAST(CAST(YEAR AS VARCHAR) || lpad(CAST(MONTH AS VARCHAR), 2, '0') AS INTEGER) AS YEAR_MONTH
    FROM card_txn_feed WHERE CREDIT_CARD_NO IS NOT NULL AND YEAR BETWEEN 1000 AND 9999 AND MONTH BETWEEN 1 AND 12 AND DAY IS NOT NULL
),
months AS (
    SELECT DISTINCT YEAR_MONTH, epoch(CAST(make_date(YEAR_MONTH // 100, YEAR_MONTH % 100, 8) + INTERVAL 1 MONTH AS TIMESTAMP)) AS issued_at FROM bills
),
issued_rows AS (
    SELECT m.YEAR_MONTH AS bill_month, f.*, row_number() OVER (PARTITION BY m.YEAR_MONTH, TRANSACTION_ID ORDER BY LANDED_AT DESC) AS rn
    FROM months m JOIN card_txn_feed f ON epoch(f.LANDED_AT) < m.issued_at
),
issued AS (
    SELECT CREDIT_CARD_NO, bill_month AS YEAR_MONTH, count(*) AS n, sum(CAST(TRANSACTION_VALUE AS DECIMAL(18, 6))) AS total
    FROM issued_rows WHERE rn = 1 AND YEAR * 100 + MONTH = bill_month AND DAY IS NOT NULL GROUP BY ALL
),
standing AS (
    SELECT CREDIT_CARD_NO, YEAR_MONTH, count(*) AS n, sum(CAST(TRANSACTION_VALUE AS DECIMAL(18, 6))) AS total FROM tx GROUP BY ALL
),
both_sides AS (
    SELECT b.CREDIT_CARD_NO, b.YEAR_MONTH, coalesce(i.n, 0) AS issued_count, round(coalesce(i.total, 0), 2) AS issued_total,
           coalesce(s.n, 0) AS current_count, round(coalesce(s.total, 0), 2) AS current_total
    FROM bills b LEFT JOIN issued i USING (CREDIT_CARD_NO, YEAR_MONTH) LEFT JOIN standing s USING (CREDIT_CARD_NO, YEAR_MONTH)
)
SELECT CREDIT_CARD_NO, YEAR_MONTH, CAST(issued_count AS BIGINT) AS issued_count, CAST(issued_total AS DOUBLE) AS issued_total,
       CAST(current_count AS BIGINT) AS current_count, CAST(current_total AS DOUBLE) AS current_total,
       CAST(current_total - issued_total AS DOUBLE) AS adjustment
FROM both_sides WHERE issued_count <> current_count OR issued_total <> current_total
