-- Mean-training-change forecasts of every forecastable city, rounded, banded and advised; DuckDB form.
WITH lf AS ({{latest_features}}),
m AS (SELECT pollutant_id, horizon, mean_delta FROM ({{naive_baseline_mae}})),
p AS (
    SELECT lf.pollutant_id, lf.city, lf.date, CAST(m.horizon AS INTEGER) AS horizon,
        round_even(lf.today_value, 2) AS today_value, round_even(m.mean_delta, 2) AS delta,
        round_even(lf.today_value + m.mean_delta, 2) AS prediction
    FROM lf JOIN m USING (pollutant_id)
),
t AS (SELECT pollutant_id, max(CASE WHEN level = 'Severe' THEN color END) AS top_color FROM health_bands GROUP BY ALL),
c AS (
    SELECT p.*,
        CASE WHEN p.prediction IS NULL OR t.pollutant_id IS NULL THEN 'Unknown' WHEN b.level IS NULL THEN 'Severe'
             ELSE b.level END AS level,
        CASE WHEN p.prediction IS NULL OR t.pollutant_id IS NULL THEN '#ccc' WHEN b.level IS NULL THEN t.top_color
             ELSE b.color END AS color,
        (p.prediction IS NOT NULL AND t.pollutant_id IS NOT NULL AND b.level IS NULL) AS out_of_range
    FROM p
    LEFT JOIN health_bands b ON b.pollutant_id = p.pollutant_id AND p.prediction >= b.lo AND p.prediction < b.hi
    LEFT JOIN t ON t.pollutant_id = p.pollutant_id
)
SELECT c.pollutant_id, c.city, c.date, c.horizon, c.today_value, c.delta, c.prediction, c.level, c.color,
    replace(coalesce(a.template, (SELECT max(template) FROM health_advice WHERE level = 'Unknown')),
            '{pollutant}', c.pollutant_id) AS advice,
    c.out_of_range
FROM c LEFT JOIN health_advice a ON a.level = c.level
