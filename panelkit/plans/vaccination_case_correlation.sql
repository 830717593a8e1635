-- needs: vaccination_fact, cases_fact
-- Pearson correlation of cumulative doses per hundred with new cases per million on the same days.
WITH v AS (
    SELECT Country_code AS code, date AS d, max(cumulative_vaccine_doses_administered_per_hundred) AS v
    FROM vaccination_fact
    WHERE Country_code IS NOT NULL AND cumulative_vaccine_doses_administered_per_hundred IS NOT NULL GROUP BY 1, 2
),
n AS (
    SELECT Country_code AS code, Date_reported AS d, max(New_cases_per_million) AS n FROM cases_fact
    WHERE Country_code IS NOT NULL AND New_cases_per_million IS NOT NULL GROUP BY 1, 2
),
pairs AS (SELECT v.code, v.v, n.n FROM v JOIN n ON n.code = v.code AND n.d = v.d)
SELECT code AS Country_code, count(*) AS pairs,
       CASE WHEN var_pop(v) > 0 AND var_pop(n) > 0 THEN corr(v, n) END AS correlation
FROM pairs GROUP BY 1 HAVING count(*) >= 30
