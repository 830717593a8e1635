-- Rates per month and level of doses per hundred; the level is the last one published by the day of the report.
WITH pop AS (
    SELECT economy AS code, CAST(right(yr, 4) AS INT) AS yr, population
    FROM (UNPIVOT population_wide ON YR2019, YR2020, YR2021, YR2022 INTO NAME yr VALUE population)
),
doses AS (
    SELECT location_key, date, max(cumulative_vaccine_doses_administered) AS total
    FROM vaccination_daily WHERE cumulative_vaccine_doses_administered IS NOT NULL
    GROUP BY ALL
),
reports AS (
    SELECT r.*, p.population, round_even(d.total / (p.population / 100) * 1000, 0) / 1000 AS level
    FROM (SELECT DISTINCT * FROM who_daily) r
    JOIN country_codes c ON c.alpha_2 = r.Country_code
    JOIN pop p ON p.code = c.alpha_3 AND p.yr = least(year(r.Date_reported), 2022) AND p.population > 0
    ASOF LEFT JOIN doses d ON d.location_key = r.Country_code AND d.date <= r.Date_reported
)
SELECT CAST(date_trunc('month', Date_reported) AS DATE) AS month,
       CASE WHEN level IS NULL THEN 'missing data' WHEN level < 0 THEN '<0' WHEN level >= 300 THEN '300+'
            ELSE CAST(50 * CAST(floor(level / 50) AS INT) AS VARCHAR) || '-' || CAST(50 * CAST(floor(level / 50) AS INT) + 50 AS VARCHAR)
       END AS category,
       count(*) AS reports,
       CAST(sum(New_cases) FILTER (New_cases >= 0) AS BIGINT) AS cases,
       CAST(sum(New_deaths) FILTER (New_deaths >= 0) AS BIGINT) AS deaths,
       sum(New_cases) FILTER (New_cases >= 0) / (sum(population) FILTER (New_cases >= 0) / 1e6) AS cases_per_million,
       sum(New_deaths) FILTER (New_deaths >= 0) / (sum(population) FILTER (New_deaths >= 0) / 1e6) AS deaths_per_million
FROM reports
GROUP BY 1, 2
