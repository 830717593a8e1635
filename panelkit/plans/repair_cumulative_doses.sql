-- Falling totals are lowered to the smallest total that follows.
WITH reported AS (
    SELECT location_key, date, max(cumulative_vaccine_doses_administered) AS reported
    FROM vaccination_daily
    WHERE location_key IS NOT NULL AND cumulative_vaccine_doses_administered IS NOT NULL
    GROUP BY ALL
),
repaired AS (
    SELECT *, min(reported) OVER (PARTITION BY location_key ORDER BY date
                                  ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS repaired
    FROM reported
)
SELECT *, repaired - lag(repaired) OVER (PARTITION BY location_key ORDER BY date) AS increase
FROM repaired
