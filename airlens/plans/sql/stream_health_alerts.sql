-- Readings by which a series becomes Poor or worse, or worsens further, in order of arrival; DuckDB form.
WITH typed AS (
    SELECT *, {{ts:last_update}} AS reading_ts, {{number:avg_value}} AS value FROM aq_readings
    WHERE station IS NOT NULL AND pollutant_id IS NOT NULL
),
sound AS (
    SELECT *, max(reading_ts) OVER (PARTITION BY station, pollutant_id ORDER BY ingest_seq
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
    FROM typed WHERE reading_ts IS NOT NULL AND value IS NOT NULL AND (collection_time IS NULL OR reading_ts <= collection_time)
),
counted AS (
    SELECT s.*, b.level IS NULL AND t.pollutant_id IS NOT NULL AS out_of_range,
        CASE WHEN t.pollutant_id IS NULL THEN 'Unknown' ELSE coalesce(b.level, 'Severe') END AS level
    FROM sound s LEFT JOIN health_bands b ON b.pollutant_id = s.pollutant_id AND s.value >= b.lo AND s.value < b.hi
    LEFT JOIN (SELECT DISTINCT pollutant_id FROM health_bands) t ON t.pollutant_id = s.pollutant_id
    WHERE earlier IS NULL OR reading_ts > earlier
),
steps AS (
    SELECT *, lag(level) OVER (PARTITION BY station, pollutant_id ORDER BY ingest_seq) AS previous_level,
        ['Good', 'Satisfactory', 'Moderate', 'Poor', 'Very Poor', 'Severe'] AS levels FROM counted
)
SELECT ingest_seq, station, city, state, pollutant_id, reading_ts, value, level, previous_level, out_of_range
FROM steps WHERE list_position(levels, level) >= 4
    AND (previous_level IS NULL OR list_position(levels, level) > list_position(levels, previous_level))
