-- Zero-based name index of each eligible city per pollutant; DuckDB form.
SELECT pollutant_id, city, CAST(row_number() OVER (PARTITION BY pollutant_id ORDER BY city) - 1 AS INTEGER) AS node_id
FROM ({{eligible_cities}})
