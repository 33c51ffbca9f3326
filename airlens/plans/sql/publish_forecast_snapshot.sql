-- The published city list: latest value rounded half-even and place; DuckDB form.
SELECT l.pollutant_id, l.city, l.node_id, l.date AS as_of, round_even(l.today_value, 2) AS today_value,
    c.state, c.lat, c.lon
FROM ({{latest_features}}) l LEFT JOIN ({{city_locations}}) c USING (pollutant_id, city)
