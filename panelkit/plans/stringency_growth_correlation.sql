-- needs: cases_fact
-- Pearson correlation of national stringency with case growth 14 days later (30 pairs or more).
WITH s AS (
    SELECT CountryCode AS code, CAST(strptime(lpad(CAST(Date AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE) AS d,
           max(StringencyIndex_Average) AS s
    FROM policy_daily WHERE Jurisdiction = 'NAT_TOTAL' AND StringencyIndex_Average IS NOT NULL GROUP BY 1, 2
),
g AS (
    SELECT Country_code AS code, Date_reported AS d, max(Weekly_pct_growth_cases) AS g FROM cases_fact
    WHERE Country_code IS NOT NULL AND Weekly_pct_growth_cases IS NOT NULL GROUP BY 1, 2
),
pairs AS (SELECT s.code, s.s, g.g FROM s JOIN g ON g.code = s.code AND g.d = s.d + INTERVAL 14 DAY)
SELECT code AS Country_code, count(*) AS pairs,
       CASE WHEN var_pop(s) > 0 AND var_pop(g) > 0 THEN corr(s, g) END AS correlation
FROM pairs GROUP BY 1 HAVING count(*) >= 30
