-- Days and share of days at each health level per city, pollutant and month; DuckDB form.
WITH days AS (SELECT *, CAST(date_trunc('month', date) AS DATE) AS month FROM ({{_city_levels}})),
months AS (SELECT pollutant_id, city, month, count(*) AS total FROM days GROUP BY ALL),
pairs AS (
    SELECT DISTINCT pollutant_id, city, month, level FROM days
    UNION
    SELECT m.pollutant_id, m.city, m.month, b.level FROM months m JOIN health_bands b USING (pollutant_id)
)
SELECT p.*, count(d.date) AS n_days, count(d.date) / any_value(m.total) AS share
FROM pairs p JOIN months m USING (pollutant_id, city, month) LEFT JOIN days d USING (pollutant_id, city, month, level)
GROUP BY p.pollutant_id, p.city, p.month, p.level
