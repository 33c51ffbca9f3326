-- Map colour of every distinct average value; DuckDB form.
SELECT avg_value, CASE WHEN avg_value IS NULL THEN 'gray' WHEN avg_value <= 50 THEN 'green'
    WHEN avg_value <= 100 THEN 'yellow' ELSE 'red' END AS color
FROM (SELECT DISTINCT avg_value FROM merged_days)
