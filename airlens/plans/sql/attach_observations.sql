-- Grid cells with the day's kept reading, flagged where no average was measured; DuckDB form.
SELECT g.date, g.station, g.pollutant_id, g.city, g.state, g.country, g.latitude, g.longitude,
    o.min_value, o.max_value, o.avg_value, o.avg_value IS NULL AS is_imputed
FROM ({{build_grid}}) g LEFT JOIN ({{latest_per_day}}) o USING (date, station, pollutant_id)
