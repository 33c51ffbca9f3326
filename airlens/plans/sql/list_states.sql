-- Distinct non-empty states ranked in code-point order; DuckDB form.
SELECT state, row_number() OVER (ORDER BY state) AS position FROM (
    SELECT DISTINCT state FROM ({{normalize_rows}}) WHERE state IS NOT NULL AND state <> '')
