-- Each requested customer edit with the first status that applies.
SELECT CHANGE_SEQ, SSN, COLUMN_NAME, NEW_VALUE, status FROM validated_changes
