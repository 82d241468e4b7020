-- Per raw branch record: which cleaning defaults and format problems apply.
SELECT BRANCH_CODE,
       BRANCH_ZIP IS NULL AS zip_defaulted,
       BRANCH_ZIP IS NOT NULL AND NOT (regexp_full_match(trim(BRANCH_ZIP), '[+-]?[0-9]+') AND TRY_CAST(trim(BRANCH_ZIP) AS INTEGER) IS NOT NULL) AS zip_invalid,
       coalesce(NOT regexp_full_match(BRANCH_PHONE, '[0-9]{10}'), true) AS phone_malformed,
       BRANCH_STATE IS NOT NULL AND BRANCH_STATE <> upper(BRANCH_STATE) AS state_not_upper,
       TRY_CAST(LAST_UPDATED AS TIMESTAMPTZ) IS NULL AS last_updated_missing
FROM branch_feed
