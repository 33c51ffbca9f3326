-- Means of the previous 3 and 7 targets, full frames only; DuckDB form.
SELECT pollutant_id, city, date,
    CASE WHEN count(target_t) OVER w3 = 3 THEN avg(target_t) OVER w3 END AS target_roll_mean_3,
    CASE WHEN count(target_t) OVER w7 = 7 THEN avg(target_t) OVER w7 END AS target_roll_mean_7
FROM ({{align_panel}})
WINDOW w3 AS (PARTITION BY pollutant_id, city ORDER BY date ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
       w7 AS (PARTITION BY pollutant_id, city ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
