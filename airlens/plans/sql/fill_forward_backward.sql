-- Neighbour-filled values carried forward then backward; DuckDB form.
SELECT date, station, pollutant_id, min_value, max_value, avg_value, is_imputed FROM ({{clean_daily_readings}})
