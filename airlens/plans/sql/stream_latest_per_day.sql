-- Latest reading per station, pollutant and closed day (ending a day before the latest reading); DuckDB form.
WITH lpd AS ({{latest_per_day}}),
seen AS (
    SELECT max({{ts:last_update}}) AS top FROM aq_readings
    WHERE station IS NOT NULL AND pollutant_id IS NOT NULL
)
SELECT station, pollutant_id, date, ingest_seq, reading_ts, min_value, max_value, avg_value
FROM lpd, seen WHERE date + INTERVAL 2 DAY <= top
