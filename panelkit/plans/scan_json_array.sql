-- The country list must come back from its JSON arrays unchanged.
SELECT * FROM country_codes
