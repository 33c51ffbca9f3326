-- Weather today and one and two rows back; DuckDB form.
SELECT pollutant_id, city, date,
    temperature AS w_temperature, humidity AS w_humidity, wind_speed AS w_wind_speed, wind_direction AS w_wind_direction,
    lag(temperature, 1) OVER w AS w_temperature_lag_1, lag(temperature, 2) OVER w AS w_temperature_lag_2,
    lag(humidity, 1) OVER w AS w_humidity_lag_1, lag(humidity, 2) OVER w AS w_humidity_lag_2,
    lag(wind_speed, 1) OVER w AS w_wind_speed_lag_1, lag(wind_speed, 2) OVER w AS w_wind_speed_lag_2,
    lag(wind_direction, 1) OVER w AS w_wind_direction_lag_1, lag(wind_direction, 2) OVER w AS w_wind_direction_lag_2
FROM ({{align_panel}}) WINDOW w AS (PARTITION BY pollutant_id, city ORDER BY date)
