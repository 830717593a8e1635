-- needs: policy_fact
-- (Date, CountryCode) groups of the policy fact that repeat or have a null code.
SELECT Date, CountryCode, count(*) AS rows FROM policy_fact
GROUP BY Date, CountryCode HAVING count(*) > 1 OR CountryCode IS NULL
