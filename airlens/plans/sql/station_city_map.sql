-- Trimmed (station, state) to the city of its latest row, ties to the greatest city; DuckDB form.
WITH r AS (
    SELECT regexp_replace(station, '^\s+|\s+$', '', 'g') AS station,
        coalesce(regexp_replace(state, '^\s+|\s+$', '', 'g'), '') AS state,
        regexp_replace(city, '^\s+|\s+$', '', 'g') AS city, date
    FROM merged_days
)
SELECT station, state, city FROM (
    SELECT *, row_number() OVER (PARTITION BY station, state ORDER BY date DESC, city DESC) AS rn
    FROM r WHERE station IS NOT NULL AND station <> '' AND city IS NOT NULL AND city <> '')
WHERE rn = 1
