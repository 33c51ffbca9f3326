-- Forecastable cities in index order; DuckDB form.
SELECT pollutant_id, city, CAST(row_number() OVER (PARTITION BY pollutant_id ORDER BY node_id) AS INTEGER) AS position,
    round_even(today_value, 2) AS today_value, state, lat, lon
FROM ({{publish_forecast_snapshot}})
