-- Cities with at least 35 distinct dates for a pollutant; DuckDB form.
SELECT pollutant_id, city, count(DISTINCT date) AS n_dates FROM ({{city_daily}})
GROUP BY pollutant_id, city HAVING count(DISTINCT date) >= 35
