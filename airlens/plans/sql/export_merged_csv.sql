-- The merged table as its CSV export reads back with the export schema; DuckDB form.
SELECT strftime(date, '%d-%m-%Y') AS last_update, station, city,
    state, country, latitude, longitude,
    pollutant_id, min_value, max_value, avg_value,
    temperature, humidity, wind_speed, wind_direction
FROM merged_days
