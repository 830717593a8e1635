-- Week-on-week growth of seven-report dose sums per national key; rows of one key and day
-- are ordered by their values, nulls first.
WITH src AS (
    SELECT location_key, date,
           CASE WHEN new_persons_vaccinated >= 0 THEN new_persons_vaccinated END AS npv, cumulative_persons_vaccinated AS cpv,
           CASE WHEN new_persons_fully_vaccinated >= 0 THEN new_persons_fully_vaccinated END AS npf,
           cumulative_persons_fully_vaccinated AS cpf,
           CASE WHEN new_vaccine_doses_administered >= 0 THEN new_vaccine_doses_administered END AS nvd,
           cumulative_vaccine_doses_administered AS cvd
    FROM vaccination_daily WHERE location_key IS NOT NULL AND strpos(location_key, '_') = 0
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY location_key ORDER BY date, npv NULLS FIRST, cpv NULLS FIRST,
               npf NULLS FIRST, cpf NULLS FIRST, nvd NULLS FIRST, cvd NULLS FIRST) AS rn
    FROM src
),
wk AS (
    SELECT *, CASE WHEN count(nvd) OVER w >= 6 THEN CAST(sum(nvd) OVER w AS BIGINT) END AS Weekly_doses
    FROM ranked WINDOW w AS (PARTITION BY location_key ORDER BY rn ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
),
gr AS (SELECT *, lag(Weekly_doses, 7) OVER (PARTITION BY location_key ORDER BY rn) AS base FROM wk)
SELECT location_key, date, nvd AS new_vaccine_doses_administered, Weekly_doses,
       CASE WHEN base <> 0 THEN round_even((Weekly_doses::DOUBLE / base - 1) * 1000, 0) / 1000 * 100 END
           AS Weekly_pct_growth_doses
FROM gr
