-- needs: cases_extract
-- Distinct non-null country names of the cases extract in code-point order.
SELECT Country_name, CAST(row_number() OVER (ORDER BY Country_name) AS INTEGER) AS position
FROM (SELECT DISTINCT Country_name FROM cases_extract WHERE Country_name IS NOT NULL)
