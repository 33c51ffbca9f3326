-- Place, date, coordinates and weather of each station's latest day; DuckDB form.
SELECT station, city, state, country, date, latitude, longitude, temperature, humidity, wind_speed, wind_direction
FROM (
    SELECT *, row_number() OVER (PARTITION BY station ORDER BY pollutant_id, state ASC NULLS FIRST,
        city, country, date, latitude, longitude, temperature, humidity, wind_speed, wind_direction) AS rn
    FROM ({{station_snapshot}}))
WHERE rn = 1
