-- One-day gaps filled with the neighbours' mean; DuckDB form.
SELECT date, station, pollutant_id,
    coalesce(min_value, (lag(min_value) OVER w + lead(min_value) OVER w) / 2) AS min_value,
    coalesce(max_value, (lag(max_value) OVER w + lead(max_value) OVER w) / 2) AS max_value,
    coalesce(avg_value, (lag(avg_value) OVER w + lead(avg_value) OVER w) / 2) AS avg_value,
    is_imputed
FROM ({{attach_observations}}) WINDOW w AS (PARTITION BY station, pollutant_id ORDER BY date)
