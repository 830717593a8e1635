-- The case feed must come back from CSV unchanged.
SELECT * FROM who_daily
