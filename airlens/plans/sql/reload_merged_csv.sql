-- The merged table without is_imputed, empty text read back as null; DuckDB form.
SELECT date, nullif(station, '') AS station, nullif(city, '') AS city, nullif(state, '') AS state,
    nullif(country, '') AS country, latitude, longitude, nullif(pollutant_id, '') AS pollutant_id,
    min_value, max_value, avg_value, temperature, humidity, wind_speed, wind_direction
FROM merged_days
