-- No-change and mean-change errors on test dates; DuckDB form.
WITH f AS ({{build_city_features}}),
trained AS (SELECT pollutant_id FROM ({{training_gates}}) WHERE skip_reason IS NULL),
rows AS (
    SELECT f.pollutant_id, s.split, f.target_1, f.target_2, f.target_3
    FROM f JOIN ({{drop_incomplete}}) k USING (pollutant_id, city, date)
    JOIN ({{time_split}}) s USING (pollutant_id, date)
    WHERE f.pollutant_id IN (SELECT pollutant_id FROM trained)
),
long AS (
    SELECT pollutant_id, split, 1 AS horizon, target_1 AS label FROM rows
    UNION ALL SELECT pollutant_id, split, 2, target_2 FROM rows
    UNION ALL SELECT pollutant_id, split, 3, target_3 FROM rows
),
means AS (SELECT pollutant_id, horizon, avg(label) AS mean_delta FROM long WHERE split = 'train' GROUP BY ALL)
SELECT l.pollutant_id, CAST(l.horizon AS INTEGER) AS horizon, count(*) AS n_test, avg(abs(label)) AS naive_mae,
    any_value(mean_delta) AS mean_delta, avg(abs(label - mean_delta)) AS mean_delta_mae
FROM long l JOIN means m USING (pollutant_id, horizon) WHERE split = 'test' GROUP BY ALL
