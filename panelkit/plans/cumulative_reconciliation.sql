-- Last reported cumulative doses against summed daily doses up to that day, over distinct rows.
WITH rows AS (SELECT DISTINCT * FROM vaccination_daily WHERE location_key IS NOT NULL),
last AS (
    SELECT location_key, max(date) AS last_cum_date FROM rows
    WHERE cumulative_vaccine_doses_administered IS NOT NULL GROUP BY 1
)
SELECT l.location_key, l.last_cum_date,
       max(CASE WHEN r.date = l.last_cum_date THEN r.cumulative_vaccine_doses_administered END) AS last_cumulative,
       CAST(sum(CASE WHEN r.date <= l.last_cum_date THEN r.new_vaccine_doses_administered END) AS BIGINT) AS sum_new,
       max(CASE WHEN r.date = l.last_cum_date THEN r.cumulative_vaccine_doses_administered END)
         - CAST(sum(CASE WHEN r.date <= l.last_cum_date THEN r.new_vaccine_doses_administered END) AS BIGINT) AS difference
FROM last l JOIN rows r ON r.location_key = l.location_key
GROUP BY 1, 2
