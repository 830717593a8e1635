-- Policy fact: every row with its yyyyMMdd day parsed and the four indices.
SELECT CountryName, CountryCode, Jurisdiction,
       CAST(strptime(lpad(CAST(Date AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE) AS Date,
       StringencyIndex_Average, GovernmentResponseIndex_Average,
       ContainmentHealthIndex_Average, EconomicSupportIndex
FROM policy_daily
