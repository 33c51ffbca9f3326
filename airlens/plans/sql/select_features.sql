-- Ordered model inputs of each pollutant; DuckDB form.
WITH f AS ({{build_city_features}}),
names AS (
    SELECT unnest(l) AS feature, unnest(range(1, len(l) + 1)) AS ord FROM (SELECT [
        'target_lag_1', 'target_lag_2', 'target_lag_3', 'target_lag_4', 'target_lag_5', 'target_lag_6', 'target_lag_7',
        'target_roll_mean_3', 'target_roll_std_3', 'target_roll_mean_7',
        'w_temperature', 'w_humidity', 'w_wind_speed', 'w_wind_direction',
        'w_temperature_lag_1', 'w_temperature_lag_2', 'w_humidity_lag_1', 'w_humidity_lag_2',
        'w_wind_speed_lag_1', 'w_wind_speed_lag_2', 'w_wind_direction_lag_1', 'w_wind_direction_lag_2',
        'aux_pm25', 'aux_pm10', 'aux_no2', 'aux_so2', 'aux_ozone', 'aux_nh3', 'aux_co',
        'month', 'dayofweek', 'dayofyear', 'is_weekend', 'node_id', 'lat', 'lon'] AS l)
),
counts AS (
    SELECT pollutant_id, 'aux_' || replace(lower(pollutant_id), '.', '') AS own,
        count(aux_pm25) AS aux_pm25, count(aux_pm10) AS aux_pm10, count(aux_no2) AS aux_no2, count(aux_so2) AS aux_so2,
        count(aux_ozone) AS aux_ozone, count(aux_nh3) AS aux_nh3, count(aux_co) AS aux_co
    FROM f GROUP BY pollutant_id
),
usable AS (
    SELECT c.pollutant_id, n.feature, n.ord FROM counts c, names n
    WHERE NOT starts_with(n.feature, 'aux_') OR (n.feature <> c.own AND CASE n.feature
        WHEN 'aux_pm25' THEN c.aux_pm25 WHEN 'aux_pm10' THEN c.aux_pm10 WHEN 'aux_no2' THEN c.aux_no2
        WHEN 'aux_so2' THEN c.aux_so2 WHEN 'aux_ozone' THEN c.aux_ozone WHEN 'aux_nh3' THEN c.aux_nh3
        WHEN 'aux_co' THEN c.aux_co END > 0)
)
SELECT pollutant_id, CAST(row_number() OVER (PARTITION BY pollutant_id ORDER BY ord) AS INTEGER) AS position, feature
FROM usable
