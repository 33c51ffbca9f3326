-- First arrival per (station, pollutant, reading time); DuckDB form.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY station, pollutant_id, reading_ts ORDER BY ingest_seq) AS rn
    FROM ({{drop_bad_timestamps}}))
WHERE rn = 1
