-- needs: cases_fact
-- Country-years of the cases fact with a code but no population.
SELECT Country_code, CAST(year(Date_reported) AS INTEGER) AS year, count(*) AS rows FROM cases_fact
WHERE Country_code IS NOT NULL AND population IS NULL GROUP BY ALL
