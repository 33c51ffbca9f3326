-- Rows, missing averages, distinct places and date range per cleaning stage; DuckDB form.
SELECT 'raw' AS stage, count(*) AS n_rows, count(*) FILTER (WHERE {{number:avg_value}} IS NULL) AS n_avg_null,
    count(*) FILTER (WHERE {{ts:last_update}} IS NULL) AS n_bad_ts, count(DISTINCT station) AS n_stations,
    count(DISTINCT city) AS n_cities, count(DISTINCT pollutant_id) AS n_pollutants,
    CAST(NULL AS DATE) AS first_date, CAST(NULL AS DATE) AS last_date
FROM aq_readings
UNION ALL
SELECT 'parsed', count(*), count(*) FILTER (WHERE {{number:avg_value}} IS NULL), 0, count(DISTINCT station),
    count(DISTINCT city), count(DISTINCT pollutant_id), min(CAST(reading_ts AS DATE)), max(CAST(reading_ts AS DATE))
FROM ({{drop_bad_timestamps}})
UNION ALL
SELECT 'deduped', count(*), count(*) FILTER (WHERE avg_value IS NULL), 0, count(DISTINCT station),
    count(DISTINCT city), count(DISTINCT pollutant_id), min(date), max(date)
FROM ({{latest_per_day}})
UNION ALL
SELECT 'grid', count(*), count(*) FILTER (WHERE avg_value IS NULL), 0, count(DISTINCT station),
    count(DISTINCT city), count(DISTINCT pollutant_id), min(date), max(date)
FROM ({{attach_observations}})
UNION ALL
SELECT 'filled', count(*), count(*) FILTER (WHERE avg_value IS NULL), 0, count(DISTINCT station),
    count(DISTINCT city), count(DISTINCT pollutant_id), min(date), max(date)
FROM ({{clean_daily_readings}})
