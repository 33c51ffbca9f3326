-- Dense daily station table: grid of days x stations x pollutants, filled; DuckDB form.
WITH lpd AS ({{latest_per_day}}),
dim AS (
    SELECT station, city, state, country, latitude, longitude FROM (
        SELECT *, row_number() OVER (PARTITION BY station ORDER BY reading_ts DESC, ingest_seq) AS rn FROM lpd)
    WHERE rn = 1
),
days AS (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM lpd),
polls AS (SELECT DISTINCT pollutant_id FROM lpd),
grid AS (
    SELECT d.date, s.station, p.pollutant_id, s.city, s.state, s.country, s.latitude, s.longitude
    FROM days d, dim s, polls p
),
obs AS (
    SELECT g.*, o.min_value, o.max_value, o.avg_value, o.avg_value IS NULL AS is_imputed
    FROM grid g LEFT JOIN lpd o USING (date, station, pollutant_id)
),
neighbour AS (
    SELECT * REPLACE (
        coalesce(min_value, (lag(min_value) OVER w + lead(min_value) OVER w) / 2) AS min_value,
        coalesce(max_value, (lag(max_value) OVER w + lead(max_value) OVER w) / 2) AS max_value,
        coalesce(avg_value, (lag(avg_value) OVER w + lead(avg_value) OVER w) / 2) AS avg_value)
    FROM obs WINDOW w AS (PARTITION BY station, pollutant_id ORDER BY date)
),
filled AS (
    SELECT * REPLACE (
        coalesce(min_value, last_value(min_value IGNORE NULLS) OVER f, first_value(min_value IGNORE NULLS) OVER b) AS min_value,
        coalesce(max_value, last_value(max_value IGNORE NULLS) OVER f, first_value(max_value IGNORE NULLS) OVER b) AS max_value,
        coalesce(avg_value, last_value(avg_value IGNORE NULLS) OVER f, first_value(avg_value IGNORE NULLS) OVER b) AS avg_value)
    FROM neighbour
    WINDOW f AS (PARTITION BY station, pollutant_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           b AS (PARTITION BY station, pollutant_id ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT date, station, city, state, country, latitude, longitude, pollutant_id,
       min_value, max_value, avg_value, is_imputed
FROM filled
