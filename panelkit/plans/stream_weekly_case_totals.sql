-- Weekly totals per code and Monday-starting week over every row, repeats included.
SELECT Country_code, CAST(date_trunc('week', Date_reported) AS DATE) AS week_start,
       CAST(sum(New_cases) AS BIGINT) AS new_cases, CAST(sum(New_deaths) AS BIGINT) AS new_deaths,
       count(*) AS rows
FROM who_daily WHERE Country_code IS NOT NULL
GROUP BY 1, 2
