-- PM2.5 marker per station from its earliest day; DuckDB form.
SELECT station, state, date, latitude, longitude, avg_value,
    CASE WHEN avg_value IS NULL THEN 'gray' WHEN avg_value <= 50 THEN 'green'
         WHEN avg_value <= 100 THEN 'yellow' ELSE 'red' END AS color
FROM (
    SELECT *, row_number() OVER (PARTITION BY station
        ORDER BY date, state ASC NULLS FIRST, latitude, longitude, avg_value) AS rn
    FROM ({{normalize_rows}}) WHERE pollutant_id = 'PM2.5')
WHERE rn = 1
