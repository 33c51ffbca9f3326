-- Distinct (state, station) pairs with their rank in the state and overall; DuckDB form.
SELECT state, station,
    row_number() OVER (PARTITION BY state ORDER BY station) AS position,
    dense_rank() OVER (ORDER BY station) AS all_position
FROM (SELECT DISTINCT state, station FROM ({{normalize_rows}}))
