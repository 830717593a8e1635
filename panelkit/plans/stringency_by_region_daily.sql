-- Unweighted mean of each country's largest national stringency per region and day.
WITH s AS (
    SELECT CountryCode AS code, CAST(strptime(lpad(CAST(Date AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE) AS Date,
           max(StringencyIndex_Average) AS s
    FROM policy_daily WHERE Jurisdiction = 'NAT_TOTAL' AND StringencyIndex_Average IS NOT NULL GROUP BY 1, 2
)
SELECT nullif(c.region, '') AS region, s.Date, count(*) AS countries, avg(s.s) AS avg_stringency
FROM s LEFT JOIN country_codes c ON c.alpha_3 = s.code
GROUP BY 1, 2
