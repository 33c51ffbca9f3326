-- Each (station, pollutant) series with its date rank; DuckDB form.
SELECT station, pollutant_id, date, avg_value,
    rank() OVER (PARTITION BY station, pollutant_id ORDER BY date) AS position
FROM ({{normalize_rows}})
