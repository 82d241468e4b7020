-- One line per transaction in the bulk loader's format.
SELECT TRANSACTION_ID,
       concat_ws(chr(9),
           coalesce(CAST(BRANCH_CODE AS VARCHAR), '\N'),
           coalesce(replace(replace(replace(CREDIT_CARD_NO, '\', '\\'), chr(9), '\t'), chr(10), '\n'), '\N'),
           coalesce(CAST(CUST_SSN AS VARCHAR), '\N'),
           CAST(TRANSACTION_ID AS VARCHAR),
           coalesce(replace(replace(replace(TRANSACTION_TYPE, '\', '\\'), chr(9), '\t'), chr(10), '\n'), '\N'),
           coalesce(regexp_replace(CAST(TRANSACTION_VALUE AS VARCHAR), '\.0$', ''), '\N'),
           coalesce(TIMEID, '\N')) AS line
FROM tx
