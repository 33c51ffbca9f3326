-- Reading and coordinate text typed as doubles, junk as null; DuckDB form.
SELECT ingest_seq, {{number:latitude}} AS latitude, {{number:longitude}} AS longitude,
    {{number:min_value}} AS min_value, {{number:max_value}} AS max_value, {{number:avg_value}} AS avg_value
FROM aq_readings
