-- Mean of state means per (pollutant, city name, date); DuckDB form.
SELECT pollutant_id, city, date, avg(avg_value) AS target_t, avg(temperature) AS temperature,
    avg(humidity) AS humidity, avg(wind_speed) AS wind_speed, avg(wind_direction) AS wind_direction
FROM ({{keep_cities}}) GROUP BY pollutant_id, city, date
