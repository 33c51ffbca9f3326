-- Each date as day-first and ISO text; DuckDB form.
SELECT date, strftime(date, '%d-%m-%Y') AS day_first, strftime(date, '%Y-%m-%d') AS iso
FROM (SELECT DISTINCT date FROM merged_days)
