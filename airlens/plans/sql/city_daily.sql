-- Plain means per (pollutant, city, state, date); DuckDB form.
SELECT pollutant_id, city, state, date, avg(avg_value) AS avg_value, avg(min_value) AS min_value,
    avg(max_value) AS max_value, avg(latitude) AS latitude, avg(longitude) AS longitude,
    avg(temperature) AS temperature, avg(humidity) AS humidity, avg(wind_speed) AS wind_speed,
    avg(wind_direction) AS wind_direction
FROM merged_days
WHERE avg_value IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL AND date IS NOT NULL AND pollutant_id IS NOT NULL
GROUP BY pollutant_id, city, state, date
