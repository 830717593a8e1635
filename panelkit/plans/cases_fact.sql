-- Cases fact: weekly sums and growth per alpha-2 series, alpha-3 lookup,
-- population of the day's year (2022 after 2022) and per-million rates.
-- Rows of one code and day are ordered by their values, nulls first.
WITH pop AS (
    SELECT economy AS code, 2019 AS yr, YR2019 AS population FROM population_wide
    UNION ALL SELECT economy, 2020, YR2020 FROM population_wide
    UNION ALL SELECT economy, 2021, YR2021 FROM population_wide
    UNION ALL SELECT economy, 2022, YR2022 FROM population_wide
),
src AS (
    SELECT Date_reported, Country_code AS src_code, WHO_region,
           CASE WHEN New_cases >= 0 THEN New_cases END AS New_cases, Cumulative_cases,
           CASE WHEN New_deaths >= 0 THEN New_deaths END AS New_deaths, Cumulative_deaths,
           row_number() OVER (PARTITION BY Country_code ORDER BY Date_reported,
               CASE WHEN New_cases >= 0 THEN New_cases END NULLS FIRST,
               CASE WHEN New_deaths >= 0 THEN New_deaths END NULLS FIRST,
               Cumulative_cases NULLS FIRST, Cumulative_deaths NULLS FIRST,
               WHO_region NULLS FIRST, Country NULLS FIRST) AS rn
    FROM who_daily
),
wk AS (
    SELECT *,
           CASE WHEN src_code IS NOT NULL AND count(New_cases) OVER w >= 6
                THEN CAST(sum(New_cases) OVER w AS BIGINT) END AS Weekly_cases,
           CASE WHEN src_code IS NOT NULL AND count(New_deaths) OVER w >= 6
                THEN CAST(sum(New_deaths) OVER w AS BIGINT) END AS Weekly_deaths
    FROM src
    WINDOW w AS (PARTITION BY src_code ORDER BY rn ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
),
gr AS (
    SELECT *,
           lag(Weekly_cases, 7) OVER (PARTITION BY src_code ORDER BY rn) AS base_cases,
           lag(Weekly_deaths, 7) OVER (PARTITION BY src_code ORDER BY rn) AS base_deaths
    FROM wk
),
joined AS (
    SELECT gr.*, cc.alpha_3 AS Country_code, cc.name AS Country_name, pop.population
    FROM gr
    LEFT JOIN country_codes cc ON cc.alpha_2 = gr.src_code
    LEFT JOIN pop ON pop.code = cc.alpha_3 AND pop.yr = least(year(gr.Date_reported), 2022)
)
SELECT Date_reported, WHO_region, New_cases, Cumulative_cases, New_deaths, Cumulative_deaths,
       Weekly_cases, Weekly_deaths,
       CASE WHEN src_code IS NOT NULL AND base_cases <> 0
            THEN round_even((Weekly_cases::DOUBLE / base_cases::DOUBLE - 1) * 1000, 0) / 1000 * 100 END
           AS Weekly_pct_growth_cases,
       CASE WHEN src_code IS NOT NULL AND base_deaths <> 0
            THEN round_even((Weekly_deaths::DOUBLE / base_deaths::DOUBLE - 1) * 1000, 0) / 1000 * 100 END
           AS Weekly_pct_growth_deaths,
       Country_code, Country_name, population,
       CASE WHEN population <> 0 THEN round_even(New_cases / (population / 1e6) * 1000, 0) / 1000 END AS New_cases_per_million,
       CASE WHEN population <> 0 THEN round_even(New_deaths / (population / 1e6) * 1000, 0) / 1000 END AS New_deaths_per_million,
       CASE WHEN population <> 0 THEN round_even(Cumulative_cases / (population / 1e6) * 1000, 0) / 1000 END AS Cumulative_cases_per_million,
       CASE WHEN population <> 0 THEN round_even(Cumulative_deaths / (population / 1e6) * 1000, 0) / 1000 END AS Cumulative_deaths_per_million,
       CASE WHEN population <> 0 THEN round_even(Weekly_cases / (population / 1e6) * 1000, 0) / 1000 END AS Weekly_cases_per_million,
       CASE WHEN population <> 0 THEN round_even(Weekly_deaths / (population / 1e6) * 1000, 0) / 1000 END AS Weekly_deaths_per_million
FROM joined
