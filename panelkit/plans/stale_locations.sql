-- Locations last reported more than 28 days before the feed's newest day.
SELECT location_key, max(date) AS last_date,
       CAST((SELECT max(date) FROM vaccination_daily) - max(date) AS INTEGER) AS days_stale
FROM vaccination_daily WHERE location_key IS NOT NULL
GROUP BY 1
HAVING (SELECT max(date) FROM vaccination_daily) - max(date) > 28
