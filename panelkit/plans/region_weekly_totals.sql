-- Distinct case rows summed per reporting region and Monday-starting week.
SELECT WHO_region, CAST(date_trunc('week', Date_reported) AS DATE) AS week_start,
       CAST(sum(New_cases) AS BIGINT) AS new_cases, CAST(sum(New_deaths) AS BIGINT) AS new_deaths,
       count(DISTINCT Country_code) AS countries
FROM (SELECT DISTINCT * FROM who_daily)
GROUP BY 1, 2
