-- Cities on their pollutant's date axis, interpolated in axis position; DuckDB form.
WITH panel AS ({{city_panel}}),
placed AS (
    SELECT c.pollutant_id, c.city, a.date, p.target_t, p.temperature, p.humidity, p.wind_speed, p.wind_direction,
        row_number() OVER (PARTITION BY c.pollutant_id, c.city ORDER BY a.date) AS i
    FROM (SELECT DISTINCT pollutant_id, city FROM panel) c
    JOIN (SELECT DISTINCT pollutant_id, date FROM panel) a USING (pollutant_id)
    LEFT JOIN panel p ON p.pollutant_id = c.pollutant_id AND p.city = c.city AND p.date = a.date
),
around AS (SELECT *, {{around:pollutant_id, city|target_t,temperature,humidity,wind_speed,wind_direction}} FROM placed)
SELECT pollutant_id, city, date, {{ramp:target_t,temperature,humidity,wind_speed,wind_direction}} FROM around
