-- needs: cases_fact
-- (Date_reported, Country_code) groups of the cases fact that repeat or have a null code.
SELECT Date_reported, Country_code, count(*) AS rows FROM cases_fact
GROUP BY Date_reported, Country_code HAVING count(*) > 1 OR Country_code IS NULL
