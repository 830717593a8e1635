-- Days present and missing, and the longest missing run, within each location's span.
WITH days AS (SELECT DISTINCT location_key, date FROM vaccination_daily WHERE location_key IS NOT NULL),
gaps AS (
    SELECT *, date - lag(date) OVER (PARTITION BY location_key ORDER BY date) - 1 AS gap FROM days
)
SELECT location_key, min(date) AS first_date, max(date) AS last_date, count(*) AS days_present,
       CAST(max(date) - min(date) + 1 - count(*) AS BIGINT) AS days_missing,
       CAST(coalesce(max(gap), 0) AS BIGINT) AS longest_gap
FROM gaps GROUP BY 1
