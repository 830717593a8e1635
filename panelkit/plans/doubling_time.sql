-- Days back to the latest earlier day at or below half of the day's cumulative cases.
WITH daily AS (
    SELECT Country_code, Date_reported, max(Cumulative_cases) AS c FROM who_daily
    WHERE Country_code IS NOT NULL GROUP BY 1, 2
)
SELECT d.Country_code, d.Date_reported, d.c AS cumulative_cases,
       CAST(d.Date_reported - (SELECT max(e.Date_reported) FROM daily e
                               WHERE e.Country_code = d.Country_code AND e.Date_reported < d.Date_reported
                                 AND 2 * e.c <= d.c) AS INTEGER) AS doubling_days
FROM daily d
WHERE d.c > 0
