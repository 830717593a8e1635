-- Country, level, parent, span, row counts and listing of every location key.
SELECT location_key, split_part(location_key, '_', 1) AS country,
       CAST(length(location_key) - length(replace(location_key, '_', '')) AS INTEGER) AS level,
       CASE WHEN strpos(location_key, '_') > 0
            THEN substr(location_key, 1, length(location_key) - strpos(reverse(location_key), '_')) END AS parent,
       min(date) AS first_date, max(date) AS last_date, count(*) AS rows, count(DISTINCT date) AS days,
       split_part(location_key, '_', 1) IN (SELECT alpha_2 FROM country_codes) AS listed
FROM vaccination_daily WHERE location_key IS NOT NULL
GROUP BY location_key
