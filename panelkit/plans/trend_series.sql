-- needs: cases_extract
-- Chosen countries' new cases per million with the first frame showing each row,
-- the anchor country's row count as the frame count, and shared axis bounds.
WITH chosen AS (
    SELECT DISTINCT Country_code FROM cases_extract
    WHERE Country_name IN ('Federated Provinces of Arvenland', 'Republic of Nalvora') AND Country_code IS NOT NULL
),
rows AS (
    SELECT Country_code, Country_name, Date_reported, New_cases_per_million AS value
    FROM cases_extract WHERE Country_code IN (SELECT Country_code FROM chosen)
),
framed AS (
    SELECT *, row_number() OVER (PARTITION BY Country_code ORDER BY Date_reported, value NULLS FIRST) AS first_frame
    FROM rows
)
SELECT Country_code, Country_name, Date_reported, value, first_frame,
       (SELECT count(*) FROM cases_extract WHERE Country_code = 'ARV') AS frames,
       (SELECT max(value) FROM rows) AS y_max,
       (SELECT min(Date_reported) FROM rows) AS date_min,
       (SELECT max(Date_reported) FROM rows) AS date_max
FROM framed
WHERE first_frame <= (SELECT count(*) FROM cases_extract WHERE Country_code = 'ARV')
