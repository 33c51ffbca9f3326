-- Change of the target 1, 2 and 3 rows ahead; DuckDB form.
SELECT pollutant_id, city, date,
    lead(target_t, 1) OVER w - target_t AS target_1, lead(target_t, 2) OVER w - target_t AS target_2,
    lead(target_t, 3) OVER w - target_t AS target_3
FROM ({{align_panel}}) WINDOW w AS (PARTITION BY pollutant_id, city ORDER BY date)
