-- Browsable rows: blank stations dropped, place names trimmed, ISO date added; DuckDB form.
SELECT * FROM (
    SELECT date,
        regexp_replace(station, '^\s+|\s+$', '', 'g') AS station,
        regexp_replace(city, '^\s+|\s+$', '', 'g') AS city,
        regexp_replace(state, '^\s+|\s+$', '', 'g') AS state,
        regexp_replace(country, '^\s+|\s+$', '', 'g') AS country,
        latitude, longitude, pollutant_id, min_value, max_value, avg_value, is_imputed,
        temperature, humidity, wind_speed, wind_direction, strftime(date, '%Y-%m-%d') AS iso_date
    FROM merged_days)
WHERE station IS NOT NULL AND station <> ''
