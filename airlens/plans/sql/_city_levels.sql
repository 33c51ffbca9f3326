-- Value and health level of each city day of the merged table; DuckDB form.
WITH states AS (
    SELECT pollutant_id, city, state, date, avg(avg_value) AS v, bool_or(NOT is_imputed) AS measured FROM ({{normalize_rows}})
    WHERE avg_value IS NOT NULL AND city <> '' AND state <> ''
    GROUP BY ALL
),
days AS (SELECT pollutant_id, city, date, avg(v) AS value, bool_or(measured) AS measured FROM states GROUP BY ALL)
SELECT d.*, CASE WHEN b.level IS NOT NULL THEN b.level
    WHEN EXISTS (SELECT 1 FROM health_bands h WHERE h.pollutant_id = d.pollutant_id) THEN 'Severe' ELSE 'Unknown' END AS level
FROM days d LEFT JOIN health_bands b ON b.pollutant_id = d.pollutant_id AND d.value >= b.lo AND d.value < b.hi
