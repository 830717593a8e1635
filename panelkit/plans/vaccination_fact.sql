-- Vaccination fact: national keys on a dense daily grid from 2020-12-02,
-- weekly sums and growth per key, alpha-3 lookup, population, per-hundred rates.
-- Rows of one key and day are ordered by their values, nulls first.
WITH pop AS (
    SELECT economy AS code, 2019 AS yr, YR2019 AS population FROM population_wide
    UNION ALL SELECT economy, 2020, YR2020 FROM population_wide
    UNION ALL SELECT economy, 2021, YR2021 FROM population_wide
    UNION ALL SELECT economy, 2022, YR2022 FROM population_wide
),
kept AS (
    SELECT date, location_key, new_persons_vaccinated, cumulative_persons_vaccinated,
           new_persons_fully_vaccinated, cumulative_persons_fully_vaccinated,
           new_vaccine_doses_administered, cumulative_vaccine_doses_administered
    FROM vaccination_daily
    WHERE location_key IS NOT NULL AND strpos(location_key, '_') = 0
),
grid AS (
    SELECT location_key,
           CAST(unnest(generate_series(DATE '2020-12-02', (SELECT max(date) FROM kept), INTERVAL 1 DAY)) AS DATE) AS date
    FROM (SELECT DISTINCT location_key FROM kept)
),
dense AS (
    SELECT g.location_key, g.date,
           CASE WHEN k.new_persons_vaccinated >= 0 THEN k.new_persons_vaccinated END AS new_persons_vaccinated,
           k.cumulative_persons_vaccinated,
           CASE WHEN k.new_persons_fully_vaccinated >= 0 THEN k.new_persons_fully_vaccinated END AS new_persons_fully_vaccinated,
           k.cumulative_persons_fully_vaccinated,
           CASE WHEN k.new_vaccine_doses_administered >= 0 THEN k.new_vaccine_doses_administered END AS new_vaccine_doses_administered,
           k.cumulative_vaccine_doses_administered
    FROM grid g LEFT JOIN kept k ON k.location_key = g.location_key AND k.date = g.date
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY location_key ORDER BY date,
               new_persons_vaccinated NULLS FIRST, cumulative_persons_vaccinated NULLS FIRST,
               new_persons_fully_vaccinated NULLS FIRST, cumulative_persons_fully_vaccinated NULLS FIRST,
               new_vaccine_doses_administered NULLS FIRST, cumulative_vaccine_doses_administered NULLS FIRST) AS rn
    FROM dense
),
wk AS (
    SELECT *,
           CASE WHEN count(new_persons_vaccinated) OVER w >= 6 THEN CAST(sum(new_persons_vaccinated) OVER w AS BIGINT) END AS Weekly_persons_vaccinated,
           CASE WHEN count(new_persons_fully_vaccinated) OVER w >= 6 THEN CAST(sum(new_persons_fully_vaccinated) OVER w AS BIGINT) END AS Weekly_persons_fully_vaccinated,
           CASE WHEN count(new_vaccine_doses_administered) OVER w >= 6 THEN CAST(sum(new_vaccine_doses_administered) OVER w AS BIGINT) END AS Weekly_vaccine_doses_administered
    FROM ranked
    WINDOW w AS (PARTITION BY location_key ORDER BY rn ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
),
gr AS (
    SELECT *,
           lag(Weekly_persons_vaccinated, 7) OVER v AS b1,
           lag(Weekly_persons_fully_vaccinated, 7) OVER v AS b2,
           lag(Weekly_vaccine_doses_administered, 7) OVER v AS b3
    FROM wk
    WINDOW v AS (PARTITION BY location_key ORDER BY rn)
),
joined AS (
    SELECT gr.*, cc.alpha_3 AS Country_code, cc.name AS Country_name, pop.population
    FROM gr
    LEFT JOIN country_codes cc ON cc.alpha_2 = gr.location_key
    LEFT JOIN pop ON pop.code = cc.alpha_3 AND pop.yr = least(year(gr.date), 2022)
)
SELECT date, new_persons_vaccinated, cumulative_persons_vaccinated, new_persons_fully_vaccinated,
       cumulative_persons_fully_vaccinated, new_vaccine_doses_administered, cumulative_vaccine_doses_administered,
       Country_name, Country_code,
       Weekly_persons_vaccinated, Weekly_persons_fully_vaccinated, Weekly_vaccine_doses_administered,
       CASE WHEN b1 <> 0 THEN round_even((Weekly_persons_vaccinated::DOUBLE / b1 - 1) * 1000, 0) / 1000 * 100 END AS Weekly_pct_growth_persons_vaccinated,
       CASE WHEN b2 <> 0 THEN round_even((Weekly_persons_fully_vaccinated::DOUBLE / b2 - 1) * 1000, 0) / 1000 * 100 END AS Weekly_pct_growth_persons_fully_vaccinated,
       CASE WHEN b3 <> 0 THEN round_even((Weekly_vaccine_doses_administered::DOUBLE / b3 - 1) * 1000, 0) / 1000 * 100 END AS Weekly_pct_growth_vaccine_doses_administered,
       population,
       CASE WHEN population <> 0 THEN round_even(new_persons_vaccinated / (population / 100) * 1000, 0) / 1000 END AS new_persons_vaccinated_per_hundred,
       CASE WHEN population <> 0 THEN round_even(new_persons_fully_vaccinated / (population / 100) * 1000, 0) / 1000 END AS new_persons_fully_vaccinated_per_hundred,
       CASE WHEN population <> 0 THEN round_even(new_vaccine_doses_administered / (population / 100) * 1000, 0) / 1000 END AS new_vaccine_doses_administered_per_hundred,
       CASE WHEN population <> 0 THEN round_even(Weekly_persons_vaccinated / (population / 100) * 1000, 0) / 1000 END AS Weekly_persons_vaccinated_per_hundred,
       CASE WHEN population <> 0 THEN round_even(Weekly_persons_fully_vaccinated / (population / 100) * 1000, 0) / 1000 END AS Weekly_persons_fully_vaccinated_per_hundred,
       CASE WHEN population <> 0 THEN round_even(Weekly_vaccine_doses_administered / (population / 100) * 1000, 0) / 1000 END AS Weekly_vaccine_doses_administered_per_hundred,
       CASE WHEN population <> 0 THEN round_even(cumulative_vaccine_doses_administered / (population / 100) * 1000, 0) / 1000 END AS cumulative_vaccine_doses_administered_per_hundred
FROM joined
