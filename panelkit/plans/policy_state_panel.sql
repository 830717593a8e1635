-- State stringency beside the country's national stringency on the same day.
WITH nat AS (
    SELECT CountryCode, Date, max(StringencyIndex_Average) AS national_stringency
    FROM policy_daily WHERE Jurisdiction = 'NAT_TOTAL' GROUP BY 1, 2
)
SELECT s.CountryCode, s.RegionCode, s.RegionName,
       CAST(strptime(lpad(CAST(s.Date AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE) AS Date,
       s.StringencyIndex_Average, n.national_stringency,
       s.StringencyIndex_Average - n.national_stringency AS gap
FROM policy_daily s LEFT JOIN nat n ON n.CountryCode = s.CountryCode AND n.Date = s.Date
WHERE s.Jurisdiction = 'STATE_TOTAL'
