-- First state and first non-null coordinates of each eligible city; DuckDB form.
SELECT pollutant_id, city, min(state) AS state,
    first(latitude ORDER BY state, date) FILTER (WHERE latitude IS NOT NULL) AS lat,
    first(longitude ORDER BY state, date) FILTER (WHERE longitude IS NOT NULL) AS lon
FROM ({{keep_cities}}) GROUP BY pollutant_id, city
