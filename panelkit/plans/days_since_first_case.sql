-- needs: cases_fact
-- Rows from each code's first day with 100 cumulative cases, numbered in days from it.
WITH onset AS (
    SELECT Country_code, min(Date_reported) AS onset FROM cases_fact
    WHERE Country_code IS NOT NULL AND Cumulative_cases >= 100 GROUP BY 1
)
SELECT f.Country_code, f.Date_reported, CAST(f.Date_reported - o.onset AS INTEGER) AS day_number,
       f.Cumulative_cases_per_million
FROM cases_fact f JOIN onset o ON o.Country_code = f.Country_code
WHERE f.Date_reported >= o.onset
