-- Health level and colour of every daily reading; DuckDB form.
SELECT m.date, m.station, m.state, m.pollutant_id, m.avg_value,
    CASE WHEN m.avg_value IS NULL OR t.pollutant_id IS NULL THEN 'Unknown' WHEN b.level IS NULL THEN 'Severe' ELSE b.level END AS level,
    CASE WHEN m.avg_value IS NULL OR t.pollutant_id IS NULL THEN '#ccc' WHEN b.level IS NULL THEN t.top_color ELSE b.color END AS color,
    (m.avg_value IS NOT NULL AND t.pollutant_id IS NOT NULL AND b.level IS NULL) AS out_of_range
FROM merged_days m
LEFT JOIN health_bands b ON b.pollutant_id = m.pollutant_id AND m.avg_value >= b.lo AND m.avg_value < b.hi
LEFT JOIN (SELECT pollutant_id, max(CASE WHEN level = 'Severe' THEN color END) AS top_color
           FROM health_bands GROUP BY ALL) t ON t.pollutant_id = m.pollutant_id
