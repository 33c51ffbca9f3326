-- Keys of the feature rows with every listed input and all labels; DuckDB form.
WITH f AS ({{build_city_features}}),
sel AS (SELECT pollutant_id, list(feature) AS l FROM ({{select_features}}) GROUP BY pollutant_id)
SELECT f.pollutant_id, f.city, f.date FROM f JOIN sel USING (pollutant_id)
WHERE target_lag_1 IS NOT NULL AND target_lag_2 IS NOT NULL AND target_lag_3 IS NOT NULL AND target_lag_4 IS NOT NULL
  AND target_lag_5 IS NOT NULL AND target_lag_6 IS NOT NULL AND target_lag_7 IS NOT NULL
  AND target_roll_mean_3 IS NOT NULL AND target_roll_std_3 IS NOT NULL AND target_roll_mean_7 IS NOT NULL
  AND w_temperature IS NOT NULL AND w_humidity IS NOT NULL AND w_wind_speed IS NOT NULL AND w_wind_direction IS NOT NULL
  AND w_temperature_lag_1 IS NOT NULL AND w_temperature_lag_2 IS NOT NULL AND w_humidity_lag_1 IS NOT NULL
  AND w_humidity_lag_2 IS NOT NULL AND w_wind_speed_lag_1 IS NOT NULL AND w_wind_speed_lag_2 IS NOT NULL
  AND w_wind_direction_lag_1 IS NOT NULL AND w_wind_direction_lag_2 IS NOT NULL
  AND (NOT list_contains(l, 'aux_pm25') OR aux_pm25 IS NOT NULL) AND (NOT list_contains(l, 'aux_pm10') OR aux_pm10 IS NOT NULL)
  AND (NOT list_contains(l, 'aux_no2') OR aux_no2 IS NOT NULL) AND (NOT list_contains(l, 'aux_so2') OR aux_so2 IS NOT NULL)
  AND (NOT list_contains(l, 'aux_ozone') OR aux_ozone IS NOT NULL) AND (NOT list_contains(l, 'aux_nh3') OR aux_nh3 IS NOT NULL)
  AND (NOT list_contains(l, 'aux_co') OR aux_co IS NOT NULL)
  AND month IS NOT NULL AND dayofweek IS NOT NULL AND dayofyear IS NOT NULL AND is_weekend IS NOT NULL
  AND node_id IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
  AND target_1 IS NOT NULL AND target_2 IS NOT NULL AND target_3 IS NOT NULL
