-- Stations whose name contains "road", ignoring case; DuckDB form.
SELECT DISTINCT station FROM ({{normalize_rows}}) WHERE contains(lower(station), 'road')
