-- Vaccinations of regions and districts per hundred people on a dense daily grid.
-- Rows of one key and day are ordered by their values, nulls first.
WITH days AS (
    SELECT CAST(unnest(generate_series(DATE '2020-12-02', max(date), INTERVAL 1 DAY)) AS DATE) AS date
    FROM vaccination_daily WHERE location_key IS NOT NULL
),
rows AS (
    SELECT g.location_key, g.date, CASE WHEN new_persons_vaccinated >= 0 THEN new_persons_vaccinated END AS a,
           CASE WHEN new_persons_fully_vaccinated >= 0 THEN new_persons_fully_vaccinated END AS b,
           CASE WHEN new_vaccine_doses_administered >= 0 THEN new_vaccine_doses_administered END AS c,
           cumulative_vaccine_doses_administered AS total
    FROM (SELECT * FROM days, (SELECT DISTINCT location_key FROM vaccination_daily WHERE strpos(location_key, '_') > 0)) g
    LEFT JOIN vaccination_daily v ON v.location_key = g.location_key AND v.date = g.date
),
weekly AS (
    SELECT *, CASE WHEN count(a) OVER w >= 6 THEN sum(a) OVER w END AS wa, CASE WHEN count(b) OVER w >= 6 THEN sum(b) OVER w END AS wb,
           CASE WHEN count(c) OVER w >= 6 THEN sum(c) OVER w END AS wc
    FROM rows
    WINDOW w AS (PARTITION BY location_key ORDER BY date, a NULLS FIRST, b NULLS FIRST, c NULLS FIRST, total NULLS FIRST
                 ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
)
SELECT w.location_key, date, population,
       round_even(a / people * 1000, 0) / 1000 AS new_persons_vaccinated_per_hundred,
       round_even(b / people * 1000, 0) / 1000 AS new_persons_fully_vaccinated_per_hundred,
       round_even(c / people * 1000, 0) / 1000 AS new_vaccine_doses_administered_per_hundred,
       round_even(wa / people * 1000, 0) / 1000 AS Weekly_persons_vaccinated_per_hundred,
       round_even(wb / people * 1000, 0) / 1000 AS Weekly_persons_fully_vaccinated_per_hundred,
       round_even(wc / people * 1000, 0) / 1000 AS Weekly_vaccine_doses_administered_per_hundred,
       round_even(total / people * 1000, 0) / 1000 AS cumulative_vaccine_doses_administered_per_hundred
FROM weekly w LEFT JOIN (SELECT *, CASE WHEN population <> 0 THEN population / 100 END AS people FROM location_population) p
     ON p.location_key = w.location_key
