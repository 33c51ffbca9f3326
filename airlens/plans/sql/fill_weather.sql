-- Complete weather per station over the grid's range, interpolated per station; DuckDB form.
WITH lpd AS ({{latest_per_day}}),
days AS (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM lpd),
placed AS (
    SELECT s.station, d.date, w.temperature, w.humidity, w.wind_speed, w.wind_direction,
        row_number() OVER (PARTITION BY s.station ORDER BY d.date) AS i
    FROM (SELECT DISTINCT station FROM lpd) s CROSS JOIN days d
    LEFT JOIN ({{load_weather_payloads}}) w ON w.station = s.station AND w.date = d.date
),
around AS (SELECT *, {{around:station|temperature,humidity,wind_speed,wind_direction}} FROM placed)
SELECT station, date, {{ramp:temperature,humidity,wind_speed,wind_direction}} FROM around
