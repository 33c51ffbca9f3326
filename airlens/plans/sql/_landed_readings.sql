-- Records of landed pages that join the history: whole runs of new days, repeats in a run once; DuckDB form.
SELECT (SELECT coalesce(max(ingest_seq), 0) FROM main.aq_readings) + row_number() OVER (ORDER BY collection_time, page_offset, position) AS ingest_seq, *
FROM (
    SELECT * FROM ({{flatten_feed_pages}})
    WHERE CAST(collection_time AS DATE) NOT IN (
        SELECT CAST(collection_time AS DATE) FROM main.aq_readings WHERE collection_time IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY collection_time, country, state, city, station, last_update, latitude, longitude,
        pollutant_id, min_value, max_value, avg_value ORDER BY page_offset, position) = 1)
