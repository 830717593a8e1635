-- First and last day of each daily feed.
SELECT 'who_daily' AS feed, min(Date_reported) AS first_date, max(Date_reported) AS last_date FROM who_daily
UNION ALL SELECT 'vaccination_daily', min(date), max(date) FROM vaccination_daily
UNION ALL SELECT 'policy_daily', CAST(strptime(lpad(CAST(min(Date) AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE),
                 CAST(strptime(lpad(CAST(max(Date) AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE) FROM policy_daily
