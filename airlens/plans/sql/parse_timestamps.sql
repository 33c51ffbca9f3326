-- Reading-time text typed as timestamps, junk as null; DuckDB form.
SELECT ingest_seq, last_update, {{ts:last_update}} AS reading_ts FROM aq_readings
