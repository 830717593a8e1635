-- Mean national stringency per code and Monday-starting week over distinct rows.
SELECT CountryCode,
       CAST(date_trunc('week', strptime(lpad(CAST(Date AS VARCHAR), 8, '0'), '%Y%m%d')) AS DATE) AS week_start,
       count(DISTINCT Date) AS days, avg(StringencyIndex_Average) AS avg_stringency
FROM (SELECT DISTINCT * FROM policy_daily WHERE Jurisdiction = 'NAT_TOTAL')
GROUP BY 1, 2
