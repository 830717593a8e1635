-- Days whose new cases are more than five scaled median absolute deviations from the
-- median of the previous 28 days (at least 14 of them with a report).
WITH daily AS (
    SELECT Country_code, Date_reported, max(New_cases) AS x FROM who_daily
    WHERE Country_code IS NOT NULL AND New_cases IS NOT NULL GROUP BY 1, 2
),
win AS (
    SELECT *, list(x::DOUBLE) OVER (PARTITION BY Country_code ORDER BY Date_reported
              RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAYS PRECEDING) AS vals
    FROM daily
),
base AS (
    SELECT *, list_aggregate(vals, 'median') AS baseline FROM win WHERE len(vals) >= 14
),
scored AS (
    SELECT *, list_aggregate(list_transform(vals, lambda v: abs(v - baseline)), 'median') AS mad FROM base
)
SELECT Country_code, Date_reported, x AS New_cases, baseline, (x - baseline) / (1.4826 * mad) AS score
FROM scored
WHERE mad > 0 AND abs((x - baseline) / (1.4826 * mad)) > 5
