-- Every location on a dense daily grid from 2020-12-02 with weekly sums and growth;
-- rows of one key and day are ordered by their daily values, nulls first.
WITH kept AS (
    SELECT date, location_key, new_persons_vaccinated, new_persons_fully_vaccinated, new_vaccine_doses_administered
    FROM vaccination_daily WHERE location_key IS NOT NULL
),
grid AS (
    SELECT location_key,
           CAST(unnest(generate_series(DATE '2020-12-02', (SELECT max(date) FROM kept), INTERVAL 1 DAY)) AS DATE) AS date
    FROM (SELECT DISTINCT location_key FROM kept)
),
dense AS (
    SELECT g.location_key, g.date,
           CASE WHEN k.new_persons_vaccinated >= 0 THEN k.new_persons_vaccinated END AS new_persons_vaccinated,
           CASE WHEN k.new_persons_fully_vaccinated >= 0 THEN k.new_persons_fully_vaccinated END AS new_persons_fully_vaccinated,
           CASE WHEN k.new_vaccine_doses_administered >= 0 THEN k.new_vaccine_doses_administered END AS new_vaccine_doses_administered
    FROM grid g LEFT JOIN kept k ON k.location_key = g.location_key AND k.date = g.date
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY location_key ORDER BY date, new_persons_vaccinated NULLS FIRST,
               new_persons_fully_vaccinated NULLS FIRST, new_vaccine_doses_administered NULLS FIRST) AS rn
    FROM dense
),
wk AS (
    SELECT *,
           CASE WHEN count(new_persons_vaccinated) OVER w >= 6 THEN CAST(sum(new_persons_vaccinated) OVER w AS BIGINT) END AS Weekly_persons_vaccinated,
           CASE WHEN count(new_persons_fully_vaccinated) OVER w >= 6 THEN CAST(sum(new_persons_fully_vaccinated) OVER w AS BIGINT) END AS Weekly_persons_fully_vaccinated,
           CASE WHEN count(new_vaccine_doses_administered) OVER w >= 6 THEN CAST(sum(new_vaccine_doses_administered) OVER w AS BIGINT) END AS Weekly_vaccine_doses_administered
    FROM ranked WINDOW w AS (PARTITION BY location_key ORDER BY rn ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
),
gr AS (
    SELECT *, lag(Weekly_persons_vaccinated, 7) OVER v AS b1, lag(Weekly_persons_fully_vaccinated, 7) OVER v AS b2,
           lag(Weekly_vaccine_doses_administered, 7) OVER v AS b3
    FROM wk WINDOW v AS (PARTITION BY location_key ORDER BY rn)
)
SELECT location_key, date, new_persons_vaccinated, new_persons_fully_vaccinated, new_vaccine_doses_administered,
       Weekly_persons_vaccinated, Weekly_persons_fully_vaccinated, Weekly_vaccine_doses_administered,
       CASE WHEN b1 <> 0 THEN round_even((Weekly_persons_vaccinated::DOUBLE / b1 - 1) * 1000, 0) / 1000 * 100 END AS Weekly_pct_growth_persons_vaccinated,
       CASE WHEN b2 <> 0 THEN round_even((Weekly_persons_fully_vaccinated::DOUBLE / b2 - 1) * 1000, 0) / 1000 * 100 END AS Weekly_pct_growth_persons_fully_vaccinated,
       CASE WHEN b3 <> 0 THEN round_even((Weekly_vaccine_doses_administered::DOUBLE / b3 - 1) * 1000, 0) / 1000 * 100 END AS Weekly_pct_growth_vaccine_doses_administered
FROM gr
