-- Vaccination rows whose key is non-null and has no underscore.
SELECT * FROM vaccination_daily WHERE location_key IS NOT NULL AND strpos(location_key, '_') = 0
