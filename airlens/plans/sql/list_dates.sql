-- Distinct dates of each (state, station), oldest first; DuckDB form.
SELECT state, station, date, row_number() OVER (PARTITION BY state, station ORDER BY date) AS position
FROM (SELECT DISTINCT state, station, date FROM ({{normalize_rows}}))
