-- Latest city level of each pollutant with its health band; DuckDB form.
WITH daily AS ({{clean_daily_readings}}),
state_means AS (
    SELECT pollutant_id, city, state, date, avg(avg_value) AS v FROM daily
    WHERE avg_value IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL AND date IS NOT NULL
    GROUP BY ALL
),
city_days AS (SELECT pollutant_id, city, date, avg(v) AS value FROM state_means GROUP BY ALL),
latest AS (
    SELECT pollutant_id, city, date, value FROM (
        SELECT *, row_number() OVER (PARTITION BY pollutant_id, city ORDER BY date DESC) AS rn FROM city_days)
    WHERE rn = 1
),
banded AS (
    SELECT l.*, b.level AS b_level, b.color AS b_color,
        (SELECT max(color) FROM health_bands t WHERE t.pollutant_id = l.pollutant_id AND t.level = 'Severe') AS top_color,
        EXISTS (SELECT 1 FROM health_bands t WHERE t.pollutant_id = l.pollutant_id) AS has_bands
    FROM latest l LEFT JOIN health_bands b
      ON b.pollutant_id = l.pollutant_id AND l.value >= b.lo AND l.value < b.hi
)
SELECT pollutant_id, city, date, value,
    CASE WHEN value IS NULL OR NOT has_bands THEN 'Unknown' WHEN b_level IS NULL THEN 'Severe' ELSE b_level END AS level,
    CASE WHEN value IS NULL OR NOT has_bands THEN '#ccc' WHEN b_level IS NULL THEN top_color ELSE b_color END AS color
FROM banded
