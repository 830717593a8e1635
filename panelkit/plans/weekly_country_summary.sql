-- Distinct case rows summed per code and ISO week.
SELECT Country_code, CAST(isoyear(Date_reported) AS INTEGER) AS iso_year,
       CAST(week(Date_reported) AS INTEGER) AS iso_week,
       CAST(sum(New_cases) AS BIGINT) AS new_cases, CAST(sum(New_deaths) AS BIGINT) AS new_deaths,
       count(DISTINCT Date_reported) AS days, max(Cumulative_cases) AS max_cumulative_cases
FROM (SELECT DISTINCT * FROM who_daily WHERE Country_code IS NOT NULL)
GROUP BY 1, 2, 3
