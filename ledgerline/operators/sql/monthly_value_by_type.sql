-- Money total per month and transaction type, one column per type and "other" for the rest.
SELECT YEAR_MONTH,
       CAST(coalesce(round(sum(CAST(TRANSACTION_VALUE AS DECIMAL(18, 6))) FILTER (WHERE TRANSACTION_TYPE = 'Education'), 2), 0) AS DOUBLE) AS Education,
       CAST(coalesce(round(sum(CAST(TRANSACTION_VALUE AS DECIMAL(18, 6))) FILTER (WHERE TRANSACTION_TYPE = 'Grocery'), 2), 0) AS DOUBLE) AS Grocery,
       CAST(coalesce(round(sum(CAST(TRANSACTION_VALUE AS DECIMAL(18, 6))) FILTER (WHERE TRANSACTION_TYPE = 'Bills'), 2), 0) AS DOUBLE) AS Bills,
       CAST(coalesce(round(sum(CAST(TRANSACTION_VALUE AS DECIMAL(18, 6))) FILTER (WHERE TRANSACTION_TYPE = 'Entertainment'), 2), 0) AS DOUBLE) AS Entertainment,
       CAST(coalesce(round(sum(CAST(TRANSACTION_VALUE AS DECIMAL(18, 6))) FILTER (WHERE TRANSACTION_TYPE = 'Healthcare'), 2), 0) AS DOUBLE) AS Healthcare,
       CAST(coalesce(round(sum(CAST(TRANSACTION_VALUE AS DECIMAL(18, 6))) FILTER (WHERE TRANSACTION_TYPE = 'Gas'), 2), 0) AS DOUBLE) AS Gas,
       CAST(coalesce(round(sum(CAST(TRANSACTION_VALUE AS DECIMAL(18, 6))) FILTER (WHERE TRANSACTION_TYPE = 'Test'), 2), 0) AS DOUBLE) AS Test,
       CAST(coalesce(round(sum(CAST(TRANSACTION_VALUE AS DECIMAL(18, 6))) FILTER (
           WHERE TRANSACTION_TYPE IS NULL OR TRANSACTION_TYPE NOT IN ('Education', 'Grocery', 'Bills', 'Entertainment', 'Healthcare', 'Gas', 'Test')), 2), 0) AS DOUBLE) AS other
FROM tx WHERE YEAR_MONTH IS NOT NULL GROUP BY YEAR_MONTH
