-- City days of eligible cities; DuckDB form.
SELECT d.* FROM ({{city_daily}}) d
WHERE (d.pollutant_id, d.city) IN (SELECT (pollutant_id, city) FROM ({{eligible_cities}}))
