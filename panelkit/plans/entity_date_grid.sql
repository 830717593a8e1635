-- Every reporting code on every day between the case feed's first and last report.
SELECT c.Country_code, CAST(d.d AS DATE) AS Date_reported
FROM (SELECT DISTINCT Country_code FROM who_daily WHERE Country_code IS NOT NULL) c,
     (SELECT unnest(generate_series((SELECT min(Date_reported) FROM who_daily),
                                    (SELECT max(Date_reported) FROM who_daily), INTERVAL 1 DAY)) AS d) d
