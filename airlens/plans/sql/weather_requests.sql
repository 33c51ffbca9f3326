-- Each station of the daily table with its coordinates and the global date range; DuckDB form.
WITH d AS ({{clean_daily_readings}})
SELECT DISTINCT station, latitude, longitude, (SELECT min(date) FROM d) AS start_date, (SELECT max(date) FROM d) AS end_date
FROM d
