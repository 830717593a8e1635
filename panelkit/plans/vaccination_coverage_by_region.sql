-- needs: vaccination_fact, location_dim, population_dim
-- Per region and week: the sum of each country's latest cumulative persons vaccinated up to that
-- week over the countries' summed population of the week's year, per hundred.
WITH rows AS (
    SELECT Country_code, date, CAST(date_trunc('week', date) AS DATE) AS week_start, cumulative_persons_vaccinated AS v
    FROM vaccination_fact WHERE Country_code IS NOT NULL AND cumulative_persons_vaccinated IS NOT NULL
),
last AS (SELECT Country_code, week_start, max(date) AS d FROM rows GROUP BY 1, 2),
weekly AS (
    SELECT l.Country_code, l.week_start, max(r.v) AS persons,
           lead(l.week_start) OVER (PARTITION BY l.Country_code ORDER BY l.week_start) AS next_week
    FROM last l JOIN rows r ON r.Country_code = l.Country_code AND r.date = l.d GROUP BY 1, 2
),
weeks AS (SELECT DISTINCT CAST(unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY)) AS DATE) AS week_start FROM rows),
carried AS (
    SELECT w.Country_code, k.week_start, w.persons FROM weekly w JOIN weeks k
    ON k.week_start >= w.week_start AND (w.next_week IS NULL OR k.week_start < w.next_week)
),
grouped AS (
    SELECT loc.region, w.week_start, count(*) AS countries, CAST(sum(w.persons) AS BIGINT) AS persons,
           sum(p.population) AS population
    FROM carried w
    JOIN population_dim p ON p.Country = w.Country_code AND p.Year = year(w.week_start) AND p.population > 0
    LEFT JOIN location_dim loc ON loc.alpha_3 = w.Country_code
    GROUP BY 1, 2
)
SELECT *, CASE WHEN population <> 0 THEN round_even(persons / (population / 100) * 1000, 0) / 1000 END AS persons_per_hundred
FROM grouped
