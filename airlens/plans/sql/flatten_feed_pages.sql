-- One row per record of every distinct landed page; DuckDB form.
SELECT collection_time, "offset" AS page_offset, CAST(pos AS INTEGER) AS position,
    r.country, r.state, r.city, r.station, r.last_update, r.latitude, r.longitude, r.pollutant_id,
    r.min_value, r.max_value, r.avg_value
FROM (
    SELECT collection_time, "offset", unnest(range(len(records))) AS pos, unnest(records) AS r
    FROM (SELECT DISTINCT ON (collection_time, "offset") * FROM feed_pages))
