-- The daily table with each station's filled weather; DuckDB form.
SELECT d.*, w.temperature, w.humidity, w.wind_speed, w.wind_direction
FROM ({{clean_daily_readings}}) d LEFT JOIN ({{fill_weather}}) w USING (station, date)
