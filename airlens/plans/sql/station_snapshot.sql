-- Every row of each station on its latest date; DuckDB form.
WITH r AS ({{normalize_rows}})
SELECT date, iso_date, station, city, state, country, latitude, longitude, pollutant_id,
    min_value, max_value, avg_value, is_imputed, temperature, humidity, wind_speed, wind_direction
FROM r WHERE date = (SELECT max(date) FROM r r2 WHERE r2.station = r.station)
