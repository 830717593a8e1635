-- needs: vaccination_fact
-- (date, Country_code) groups of the vaccination fact that repeat or have a null code.
SELECT date, Country_code, count(*) AS rows FROM vaccination_fact
GROUP BY date, Country_code HAVING count(*) > 1 OR Country_code IS NULL
