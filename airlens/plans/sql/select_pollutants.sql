-- PM2.5 and NO2 rows that have an average; DuckDB form.
SELECT * FROM merged_days WHERE pollutant_id IN ('PM2.5', 'NO2') AND avg_value IS NOT NULL
