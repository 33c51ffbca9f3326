-- avg_value interpolated along each (station, state, pollutant) series; DuckDB form.
WITH placed AS (
    SELECT date, station, state, pollutant_id, avg_value,
        row_number() OVER (PARTITION BY station, state, pollutant_id ORDER BY date, avg_value NULLS FIRST) AS i
    FROM merged_days WHERE station IS NOT NULL AND regexp_replace(station, '^\s+|\s+$', '', 'g') <> ''
),
around AS (SELECT *, {{around:station, state, pollutant_id|avg_value}} FROM placed)
SELECT date, station, state, pollutant_id, {{ramp:avg_value}} FROM around
