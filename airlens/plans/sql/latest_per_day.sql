-- Latest reading per station, pollutant and UTC day, values typed; DuckDB form.
WITH parsed AS (
    SELECT *,
        coalesce(
            try_strptime(t, '%d-%m-%Y %H:%M:%S'), try_strptime(t, '%d-%m-%Y %H:%M'),
            try_strptime(t, '%d-%m-%Y'), try_strptime(t, '%Y-%m-%d %H:%M:%S'),
            try_strptime(t, '%Y-%m-%d')) AS reading_ts
    FROM (SELECT *, regexp_replace(last_update, '^\s+|\s+$', '', 'g') AS t FROM aq_readings)
),
ranked AS (
    SELECT *, CAST(reading_ts AS DATE) AS date,
        row_number() OVER (PARTITION BY station, pollutant_id, CAST(reading_ts AS DATE)
                           ORDER BY reading_ts DESC, ingest_seq) AS rn
    FROM parsed
    WHERE reading_ts IS NOT NULL AND station IS NOT NULL AND pollutant_id IS NOT NULL
)
SELECT ingest_seq, station, pollutant_id, date, reading_ts, country, state, city,
    {{number:latitude}} AS latitude, {{number:longitude}} AS longitude,
    {{number:min_value}} AS min_value, {{number:max_value}} AS max_value,
    {{number:avg_value}} AS avg_value
FROM ranked WHERE rn = 1
