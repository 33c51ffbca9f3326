-- Every day of the range x every station x every pollutant; DuckDB form.
WITH lpd AS ({{latest_per_day}}),
days AS (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM lpd)
SELECT d.date, s.station, p.pollutant_id, s.city, s.state, s.country, s.latitude, s.longitude
FROM days d, ({{station_dim}}) s, (SELECT DISTINCT pollutant_id FROM lpd) p
