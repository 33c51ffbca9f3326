-- Place and coordinates of each station's most recent reading; DuckDB form.
SELECT station, city, state, country, latitude, longitude FROM (
    SELECT *, row_number() OVER (PARTITION BY station ORDER BY reading_ts DESC, ingest_seq) AS rn
    FROM ({{latest_per_day}}))
WHERE rn = 1
