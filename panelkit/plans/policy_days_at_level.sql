-- Distinct days per jurisdiction, indicator and non-null level.
WITH long AS (
    SELECT CountryCode, RegionCode, Jurisdiction, Date, 'C1M_School_closing' AS indicator, C1M_School_closing AS level FROM policy_daily
    UNION ALL SELECT CountryCode, RegionCode, Jurisdiction, Date, 'C2M_Workplace_closing', C2M_Workplace_closing FROM policy_daily
    UNION ALL SELECT CountryCode, RegionCode, Jurisdiction, Date, 'C6M_Stay_at_home_requirements', C6M_Stay_at_home_requirements FROM policy_daily
    UNION ALL SELECT CountryCode, RegionCode, Jurisdiction, Date, 'H6M_Facial_Coverings', H6M_Facial_Coverings FROM policy_daily
    UNION ALL SELECT CountryCode, RegionCode, Jurisdiction, Date, 'H7_Vaccination_policy', H7_Vaccination_policy FROM policy_daily
    UNION ALL SELECT CountryCode, RegionCode, Jurisdiction, Date, 'E1_Income_support', E1_Income_support FROM policy_daily
)
SELECT CountryCode, RegionCode, Jurisdiction, indicator, level, count(DISTINCT Date) AS days
FROM long WHERE level IS NOT NULL GROUP BY 1, 2, 3, 4, 5
