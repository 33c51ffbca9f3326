-- The first 20 forecastable cities of each pollutant and the total; DuckDB form.
SELECT pollutant_id, city, position, n_total FROM (
    SELECT pollutant_id, city, position, count(*) OVER (PARTITION BY pollutant_id) AS n_total
    FROM ({{list_forecast_cities}}))
WHERE position <= 20
