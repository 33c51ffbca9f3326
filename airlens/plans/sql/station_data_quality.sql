-- Per station and pollutant: raw readings, unparseable times, untyped averages, repeated reading times and day coverage.
WITH r AS (
    SELECT station, pollutant_id, {{ts:last_update}} AS reading_ts, {{number:avg_value}} AS avg
    FROM aq_readings WHERE station IS NOT NULL AND pollutant_id IS NOT NULL
)
SELECT station, pollutant_id, count(*) AS n_readings,
    count(*) FILTER (WHERE reading_ts IS NULL) AS n_bad_time,
    count(*) FILTER (WHERE avg IS NULL) AS n_no_value,
    count(reading_ts) - count(DISTINCT reading_ts) AS n_repeats,
    count(DISTINCT CAST(reading_ts AS DATE)) AS n_days,
    min(CAST(reading_ts AS DATE)) AS first_date, max(CAST(reading_ts AS DATE)) AS last_date,
    count(*) FILTER (WHERE reading_ts IS NULL OR avg IS NULL) AS n_unusable
FROM r GROUP BY station, pollutant_id
