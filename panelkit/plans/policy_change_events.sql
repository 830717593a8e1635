-- Distinct stringency readings that differ from the jurisdiction's reading on its latest
-- earlier day with one (the largest there).
WITH r AS (
    SELECT DISTINCT CountryCode, RegionCode, Jurisdiction,
           CAST(strptime(lpad(CAST(Date AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE) AS Date,
           StringencyIndex_Average AS current
    FROM policy_daily WHERE StringencyIndex_Average IS NOT NULL
),
d AS (
    SELECT CountryCode, RegionCode, Jurisdiction, Date, max(current) AS day_max FROM r GROUP BY 1, 2, 3, 4
),
p AS (
    SELECT *, lag(day_max) OVER (PARTITION BY CountryCode, RegionCode, Jurisdiction ORDER BY Date) AS previous FROM d
)
SELECT r.CountryCode, r.RegionCode, r.Jurisdiction, r.Date, p.previous, r.current, r.current - p.previous AS change
FROM r JOIN p ON p.CountryCode = r.CountryCode AND p.RegionCode IS NOT DISTINCT FROM r.RegionCode
             AND p.Jurisdiction = r.Jurisdiction AND p.Date = r.Date
WHERE p.previous IS NOT NULL AND p.previous <> r.current
