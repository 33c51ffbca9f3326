-- One row per group of identical history rows with its smallest ingest_seq; DuckDB form.
SELECT min(ingest_seq) AS ingest_seq, collection_time, country, state, city, station, last_update,
    latitude, longitude, pollutant_id, min_value, max_value, avg_value
FROM aq_readings
GROUP BY collection_time, country, state, city, station, last_update, latitude, longitude, pollutant_id,
    min_value, max_value, avg_value
