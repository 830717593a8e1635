-- needs: bin_label
-- Every day of the cases extract with every observed bin of new cases per million.
SELECT d.Date_reported, c.category
FROM (SELECT DISTINCT strftime(Date_reported, '%Y-%m-%d') AS Date_reported FROM bin_label) d,
     (SELECT DISTINCT category FROM bin_label) c
