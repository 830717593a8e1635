-- The six ordinal indicators of every policy row in long form.
WITH p AS (
    SELECT CountryCode, RegionCode, Jurisdiction,
           CAST(strptime(lpad(CAST(Date AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE) AS Date,
           C1M_School_closing, C2M_Workplace_closing, C6M_Stay_at_home_requirements,
           H6M_Facial_Coverings, H7_Vaccination_policy, E1_Income_support
    FROM policy_daily
)
SELECT CountryCode, RegionCode, Jurisdiction, Date, 'C1M_School_closing' AS indicator, C1M_School_closing AS level FROM p
UNION ALL SELECT CountryCode, RegionCode, Jurisdiction, Date, 'C2M_Workplace_closing', C2M_Workplace_closing FROM p
UNION ALL SELECT CountryCode, RegionCode, Jurisdiction, Date, 'C6M_Stay_at_home_requirements', C6M_Stay_at_home_requirements FROM p
UNION ALL SELECT CountryCode, RegionCode, Jurisdiction, Date, 'H6M_Facial_Coverings', H6M_Facial_Coverings FROM p
UNION ALL SELECT CountryCode, RegionCode, Jurisdiction, Date, 'H7_Vaccination_policy', H7_Vaccination_policy FROM p
UNION ALL SELECT CountryCode, RegionCode, Jurisdiction, Date, 'E1_Income_support', E1_Income_support FROM p
