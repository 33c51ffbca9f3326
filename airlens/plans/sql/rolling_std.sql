-- Sample deviation of the previous 3 targets, full frames only; DuckDB form.
SELECT pollutant_id, city, date,
    CASE WHEN count(target_t) OVER w3 = 3 THEN stddev_samp(target_t) OVER w3 END AS target_roll_std_3
FROM ({{align_panel}})
WINDOW w3 AS (PARTITION BY pollutant_id, city ORDER BY date ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
