-- Target one to seven rows back; DuckDB form.
SELECT pollutant_id, city, date,
    lag(target_t, 1) OVER w AS target_lag_1, lag(target_t, 2) OVER w AS target_lag_2, lag(target_t, 3) OVER w AS target_lag_3,
    lag(target_t, 4) OVER w AS target_lag_4, lag(target_t, 5) OVER w AS target_lag_5, lag(target_t, 6) OVER w AS target_lag_6,
    lag(target_t, 7) OVER w AS target_lag_7
FROM ({{align_panel}}) WINDOW w AS (PARTITION BY pollutant_id, city ORDER BY date)
