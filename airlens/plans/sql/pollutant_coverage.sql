-- Forecastable pollutants with their city counts; DuckDB form.
SELECT pollutant_id, count(*) AS n_cities, count(*) OVER () AS n_pollutants
FROM ({{latest_features}}) GROUP BY pollutant_id
