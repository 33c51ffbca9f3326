-- Runs of consecutive days at Poor or worse per pollutant and city; DuckDB form.
WITH bad AS (SELECT * FROM ({{_city_levels}}) WHERE level IN ('Poor', 'Very Poor', 'Severe')),
starts AS (
    SELECT *, lag(date) OVER (PARTITION BY pollutant_id, city ORDER BY date) IS DISTINCT FROM date - 1 AS first FROM bad),
runs AS (SELECT *, count(*) FILTER (first) OVER (PARTITION BY pollutant_id, city ORDER BY date) AS run FROM starts)
SELECT pollutant_id, city, min(date) AS first_date, max(date) AS last_date, count(*) AS n_days,
    count(*) FILTER (measured) AS measured_days, max(value) AS peak_value,
    first(date ORDER BY value DESC, date) AS peak_date
FROM runs GROUP BY pollutant_id, city, run
