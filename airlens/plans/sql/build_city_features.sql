-- The model table: all inputs and labels per (pollutant, city, axis date); DuckDB form.
WITH a AS ({{align_panel}}),
x AS ({{attach_aux}}),
ix AS ({{index_cities}}),
loc AS ({{city_locations}}),
base AS (
    SELECT a.*, x.aux_pm25, x.aux_pm10, x.aux_no2, x.aux_so2, x.aux_ozone, x.aux_nh3, x.aux_co,
        ix.node_id, loc.lat, loc.lon
    FROM a JOIN x USING (pollutant_id, city, date)
    LEFT JOIN ix USING (pollutant_id, city) LEFT JOIN loc USING (pollutant_id, city)
)
SELECT pollutant_id, city, date, target_t,
    lag(target_t, 1) OVER w AS target_lag_1, lag(target_t, 2) OVER w AS target_lag_2, lag(target_t, 3) OVER w AS target_lag_3,
    lag(target_t, 4) OVER w AS target_lag_4, lag(target_t, 5) OVER w AS target_lag_5, lag(target_t, 6) OVER w AS target_lag_6,
    lag(target_t, 7) OVER w AS target_lag_7,
    CASE WHEN count(target_t) OVER w3 = 3 THEN avg(target_t) OVER w3 END AS target_roll_mean_3,
    CASE WHEN count(target_t) OVER w3 = 3 THEN stddev_samp(target_t) OVER w3 END AS target_roll_std_3,
    CASE WHEN count(target_t) OVER w7 = 7 THEN avg(target_t) OVER w7 END AS target_roll_mean_7,
    temperature AS w_temperature, humidity AS w_humidity, wind_speed AS w_wind_speed, wind_direction AS w_wind_direction,
    lag(temperature, 1) OVER w AS w_temperature_lag_1, lag(temperature, 2) OVER w AS w_temperature_lag_2,
    lag(humidity, 1) OVER w AS w_humidity_lag_1, lag(humidity, 2) OVER w AS w_humidity_lag_2,
    lag(wind_speed, 1) OVER w AS w_wind_speed_lag_1, lag(wind_speed, 2) OVER w AS w_wind_speed_lag_2,
    lag(wind_direction, 1) OVER w AS w_wind_direction_lag_1, lag(wind_direction, 2) OVER w AS w_wind_direction_lag_2,
    aux_pm25, aux_pm10, aux_no2, aux_so2, aux_ozone, aux_nh3, aux_co,
    CAST(month(date) AS INTEGER) AS month, CAST(isodow(date) - 1 AS INTEGER) AS dayofweek,
    CAST(dayofyear(date) AS INTEGER) AS dayofyear, CAST(isodow(date) >= 6 AS INTEGER) AS is_weekend,
    node_id, lat, lon,
    lead(target_t, 1) OVER w - target_t AS target_1, lead(target_t, 2) OVER w - target_t AS target_2,
    lead(target_t, 3) OVER w - target_t AS target_3
FROM base
WINDOW w AS (PARTITION BY pollutant_id, city ORDER BY date),
       w3 AS (PARTITION BY pollutant_id, city ORDER BY date ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
       w7 AS (PARTITION BY pollutant_id, city ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
