-- needs: distinct_vaccination_reports
-- The clean table ends with one row per distinct feed row.
SELECT * FROM distinct_vaccination_reports
