-- needs: repair_cumulative_doses
-- The increase between two totals, spread over the days from one to the next.
SELECT location_key, CAST(unnest(generate_series(date - span_days + 1, date, INTERVAL 1 DAY)) AS DATE) AS date, span_days,
       increase / span_days AS doses
FROM (SELECT *, CAST(date - lag(date) OVER (PARTITION BY location_key ORDER BY date) AS INT) AS span_days
      FROM repair_cumulative_doses)
WHERE span_days IS NOT NULL
