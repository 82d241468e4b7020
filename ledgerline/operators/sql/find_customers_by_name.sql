-- Customers matching each name lookup on all three names, ignoring case and accents.
SELECT l.REQUEST_ID, c.*
FROM name_lookups l JOIN customers c
  ON lower(strip_accents(l.FIRST_NAME)) = lower(strip_accents(c.FIRST_NAME))
 AND lower(strip_accents(l.MIDDLE_NAME)) = lower(strip_accents(c.MIDDLE_NAME))
 AND lower(strip_accents(l.LAST_NAME)) = lower(strip_accents(c.LAST_NAME))
