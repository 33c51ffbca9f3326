-- Readings whose time text parses, without the collection time; DuckDB form.
SELECT * FROM (
    SELECT ingest_seq, country, state, city, station, last_update, latitude, longitude, pollutant_id,
        min_value, max_value, avg_value, {{ts:last_update}} AS reading_ts FROM aq_readings)
WHERE reading_ts IS NOT NULL
