-- Median, quartiles and IQR of each listed feature over train rows; DuckDB form.
WITH f AS ({{build_city_features}}),
trained AS (SELECT pollutant_id FROM ({{training_gates}}) WHERE skip_reason IS NULL),
train AS (
    SELECT f.* FROM f JOIN ({{drop_incomplete}}) k USING (pollutant_id, city, date)
    JOIN ({{time_split}}) s USING (pollutant_id, date)
    WHERE s.split = 'train' AND f.pollutant_id IN (SELECT pollutant_id FROM trained)
),
long AS (
    UNPIVOT (SELECT pollutant_id, COLUMNS(* EXCLUDE (pollutant_id, city, date, target_t, target_1, target_2, target_3))::DOUBLE
             FROM train)
    ON COLUMNS(* EXCLUDE (pollutant_id)) INTO NAME feature VALUE value
),
stats AS (
    SELECT l.pollutant_id, l.feature, quantile_cont(value, [0.25, 0.5, 0.75]) AS q
    FROM long l JOIN ({{select_features}}) s ON s.pollutant_id = l.pollutant_id AND s.feature = l.feature
    GROUP BY l.pollutant_id, l.feature
)
SELECT pollutant_id, feature, q[1] AS q25, q[2] AS median, q[3] AS q75,
    CASE WHEN q[3] - q[1] = 0 THEN 1.0 ELSE q[3] - q[1] END AS iqr
FROM stats
