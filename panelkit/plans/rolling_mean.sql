-- Trailing seven-report mean of daily cases and deaths per alpha-2 series; rows of one
-- code and day are ordered by their values, nulls first.
WITH src AS (
    SELECT Date_reported, Country_code,
           CASE WHEN New_cases >= 0 THEN New_cases END AS New_cases,
           CASE WHEN New_deaths >= 0 THEN New_deaths END AS New_deaths,
           Cumulative_cases, Cumulative_deaths, WHO_region, Country
    FROM who_daily
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY Country_code ORDER BY Date_reported, New_cases NULLS FIRST,
               New_deaths NULLS FIRST, Cumulative_cases NULLS FIRST, Cumulative_deaths NULLS FIRST,
               WHO_region NULLS FIRST, Country NULLS FIRST) AS rn
    FROM src
)
SELECT Date_reported, Country_code, New_cases, New_deaths,
       CASE WHEN Country_code IS NOT NULL AND count(New_cases) OVER w >= 6 THEN avg(New_cases) OVER w END AS Mean_cases,
       CASE WHEN Country_code IS NOT NULL AND count(New_deaths) OVER w >= 6 THEN avg(New_deaths) OVER w END AS Mean_deaths
FROM ranked
WINDOW w AS (PARTITION BY Country_code ORDER BY rn ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
