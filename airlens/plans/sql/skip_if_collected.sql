-- Whether each landed run's UTC day is already in the history; DuckDB form.
WITH runs AS (
    SELECT collection_time, sum(coalesce(len(records), 0)) AS n_records
    FROM (SELECT DISTINCT ON (collection_time, "offset") * FROM feed_pages) GROUP BY collection_time
),
days AS (
    SELECT DISTINCT CAST(timezone('UTC', collection_time) AS DATE) AS d FROM aq_readings WHERE collection_time IS NOT NULL
)
SELECT collection_time, CAST(timezone('UTC', collection_time) AS DATE) AS collection_date,
    CAST(timezone('UTC', collection_time) AS DATE) IN (SELECT d FROM days) AS skipped,
    CAST(n_records AS BIGINT) AS n_records
FROM runs
