-- needs: cases_extract
-- Bin of new cases per million on the scale 0, 10, 50, 100, 200, 500, 1000, 2000, 5000 and
-- its legend position (missing data 1, below the scale 2, the bins 3 to 10, the top 11).
WITH b AS (
    SELECT Date_reported, Country_code, New_cases_per_million,
           CASE WHEN New_cases_per_million IS NULL THEN 'missing data'
                WHEN New_cases_per_million >= 0 AND New_cases_per_million < 10 THEN '0-10'
                WHEN New_cases_per_million >= 10 AND New_cases_per_million < 50 THEN '10-50'
                WHEN New_cases_per_million >= 50 AND New_cases_per_million < 100 THEN '50-100'
                WHEN New_cases_per_million >= 100 AND New_cases_per_million < 200 THEN '100-200'
                WHEN New_cases_per_million >= 200 AND New_cases_per_million < 500 THEN '200-500'
                WHEN New_cases_per_million >= 500 AND New_cases_per_million < 1000 THEN '500-1000'
                WHEN New_cases_per_million >= 1000 AND New_cases_per_million < 2000 THEN '1000-2000'
                WHEN New_cases_per_million >= 2000 AND New_cases_per_million < 5000 THEN '2000-5000'
                WHEN New_cases_per_million < 0 THEN '<0'
                ELSE '5000+' END AS category
    FROM cases_extract
)
SELECT *, CAST(list_position(['missing data', '<0', '0-10', '10-50', '50-100', '100-200', '200-500', '500-1000',
                              '1000-2000', '2000-5000', '5000+'], category) AS INTEGER) AS legend_position
FROM b
