-- Distinct country codes of the case feed, null included.
SELECT DISTINCT Country_code FROM who_daily
