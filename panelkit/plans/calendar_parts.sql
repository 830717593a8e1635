-- Calendar parts of every reporting day; January to June is semester 1.
SELECT Date_reported, CAST(week(Date_reported) AS INTEGER) AS Week, CAST(month(Date_reported) AS INTEGER) AS Month,
       CAST(quarter(Date_reported) AS INTEGER) AS Trimester,
       CASE WHEN month(Date_reported) <= 6 THEN 1 ELSE 2 END AS Semester,
       CAST(year(Date_reported) AS INTEGER) AS Year
FROM (SELECT DISTINCT Date_reported FROM who_daily)
