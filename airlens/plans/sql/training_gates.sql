-- Whether each pollutant has enough data to train; DuckDB form.
WITH p AS (SELECT unnest(['PM2.5', 'PM10', 'NO2', 'SO2', 'OZONE', 'NH3', 'CO']) AS pollutant_id),
e AS (SELECT pollutant_id, count(*) AS n_cities FROM ({{eligible_cities}}) GROUP BY ALL),
a AS (SELECT pollutant_id, count(DISTINCT date) AS n_days FROM ({{align_panel}}) GROUP BY ALL),
s AS (SELECT k.pollutant_id, count(*) FILTER (WHERE split = 'train') AS n_train, count(*) FILTER (WHERE split = 'test') AS n_test
      FROM ({{drop_incomplete}}) k JOIN ({{time_split}}) t USING (pollutant_id, date) GROUP BY ALL),
c AS (SELECT p.pollutant_id, coalesce(n_cities, 0) AS n_cities, coalesce(n_days, 0) AS n_days,
             coalesce(n_train, 0) AS n_train, coalesce(n_test, 0) AS n_test
      FROM p LEFT JOIN e USING (pollutant_id) LEFT JOIN a USING (pollutant_id) LEFT JOIN s USING (pollutant_id))
SELECT *, CASE WHEN n_cities = 0 THEN 'no_eligible_city' WHEN n_days < 20 THEN 'few_panel_days'
    WHEN n_train < 100 THEN 'few_train_rows' WHEN n_test < 50 THEN 'few_test_rows' END AS skip_reason
FROM c
