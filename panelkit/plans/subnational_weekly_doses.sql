-- Distinct rows per location and Monday-starting week: doses, days, last cumulative value.
WITH rows AS (SELECT DISTINCT * FROM vaccination_daily WHERE location_key IS NOT NULL),
wk AS (SELECT *, CAST(date_trunc('week', date) AS DATE) AS week_start FROM rows),
last AS (
    SELECT location_key, week_start, max(date) AS d FROM wk
    WHERE cumulative_vaccine_doses_administered IS NOT NULL GROUP BY 1, 2
)
SELECT w.location_key, w.week_start, CAST(sum(w.new_vaccine_doses_administered) AS BIGINT) AS doses,
       count(DISTINCT w.date) AS days_reported,
       max(CASE WHEN w.date = l.d THEN w.cumulative_vaccine_doses_administered END) AS last_cumulative
FROM wk w LEFT JOIN last l ON l.location_key = w.location_key AND l.week_start = w.week_start
GROUP BY 1, 2
