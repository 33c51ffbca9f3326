-- Filled share of each city's pollutant series; DuckDB form.
SELECT pollutant_id, city, count(*) AS n_rows, count(*) FILTER (WHERE is_imputed) AS n_imputed,
    count(*) FILTER (WHERE avg_value IS NULL) AS n_null_avg,
    count(*) FILTER (WHERE is_imputed) / count(*) AS imputed_share
FROM merged_days WHERE city IS NOT NULL AND pollutant_id IS NOT NULL GROUP BY ALL
