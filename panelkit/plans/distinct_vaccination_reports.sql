-- The vaccination feed without exact repeated rows.
SELECT DISTINCT * FROM vaccination_daily
