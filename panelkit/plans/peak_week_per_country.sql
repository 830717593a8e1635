-- needs: cases_fact
-- Largest weekly case sum per code and the earliest day with it.
WITH rows AS (
    SELECT Country_code, Date_reported, Weekly_cases FROM cases_fact
    WHERE Country_code IS NOT NULL AND Weekly_cases IS NOT NULL
),
peak AS (SELECT Country_code, max(Weekly_cases) AS peak_weekly_cases FROM rows GROUP BY 1)
SELECT p.Country_code, min(r.Date_reported) AS peak_date, p.peak_weekly_cases
FROM peak p JOIN rows r ON r.Country_code = p.Country_code AND r.Weekly_cases = p.peak_weekly_cases
GROUP BY p.Country_code, p.peak_weekly_cases
