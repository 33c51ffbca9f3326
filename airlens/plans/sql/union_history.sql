-- History rows then page records, matched by name; DuckDB form.
SELECT ingest_seq, collection_time, country, state, city, station, last_update, latitude, longitude,
    pollutant_id, min_value, max_value, avg_value, CAST(NULL AS BIGINT) AS page_offset, CAST(NULL AS INTEGER) AS position
FROM aq_readings
UNION ALL
SELECT CAST(NULL AS BIGINT), collection_time, country, state, city, station, last_update, latitude, longitude,
    pollutant_id, min_value, max_value, avg_value, page_offset, position
FROM ({{flatten_feed_pages}})
