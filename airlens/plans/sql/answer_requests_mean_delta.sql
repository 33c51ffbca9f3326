-- Every forecast request answered from the mean-change forecasts, or the reason it fails; DuckDB form.
WITH n AS ({{normalize_request_keys}}),
r AS ({{resolve_city}}),
f AS ({{forecast_mean_delta}}),
s AS (
    SELECT n.request_id, r.city, n.state, n.pollutant,
        CASE WHEN n.name = '' THEN 'blank_name'
             WHEN NOT EXISTS (SELECT 1 FROM f WHERE f.pollutant_id = n.pollutant) THEN 'pollutant_unavailable'
             WHEN r.city IS NULL THEN 'unresolved'
             WHEN NOT EXISTS (SELECT 1 FROM f WHERE f.pollutant_id = n.pollutant AND f.city = r.city)
                 THEN 'city_lacks_pollutant'
             ELSE 'ok' END AS status
    FROM n LEFT JOIN r USING (request_id)
)
SELECT s.request_id, f.horizon, s.status, s.city, s.state, s.pollutant, f.date, f.today_value, f.prediction,
    f.delta, f.level, f.color, f.advice
FROM s LEFT JOIN f ON s.status = 'ok' AND f.pollutant_id = s.pollutant AND f.city = s.city
