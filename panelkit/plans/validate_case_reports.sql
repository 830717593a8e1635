-- needs: check_monotonic
-- One row per case report row and quarantine reason.
WITH keyed AS (
    SELECT w.*, count(*) OVER (PARTITION BY Country_code, Date_reported) AS key_rows,
           Country_code IN (SELECT alpha_2 FROM country_codes) AS known
    FROM who_daily w
),
flagged AS (
    SELECT k.*,
           EXISTS (SELECT 1 FROM check_monotonic m
                   WHERE m.Country_code = k.Country_code AND m.Date_reported = k.Date_reported
                     AND ((m.measure = 'Cumulative_cases' AND m.value = k.Cumulative_cases)
                       OR (m.measure = 'Cumulative_deaths' AND m.value = k.Cumulative_deaths))) AS fall
    FROM keyed k
)
SELECT Date_reported, Country_code, Country, WHO_region, New_cases, Cumulative_cases, New_deaths,
       Cumulative_deaths, 'null_code' AS reason FROM flagged WHERE Country_code IS NULL
UNION ALL
SELECT Date_reported, Country_code, Country, WHO_region, New_cases, Cumulative_cases, New_deaths,
       Cumulative_deaths, 'unknown_code' FROM flagged WHERE Country_code IS NOT NULL AND NOT known
UNION ALL
SELECT Date_reported, Country_code, Country, WHO_region, New_cases, Cumulative_cases, New_deaths,
       Cumulative_deaths, 'repeated_key' FROM flagged WHERE Country_code IS NOT NULL AND key_rows > 1
UNION ALL
SELECT Date_reported, Country_code, Country, WHO_region, New_cases, Cumulative_cases, New_deaths,
       Cumulative_deaths, 'cumulative_fall' FROM flagged WHERE Country_code IS NOT NULL AND fall
