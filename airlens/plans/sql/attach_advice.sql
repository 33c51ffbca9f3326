-- Advice text for each pollutant and level that occurs; DuckDB form.
SELECT p.pollutant_id, p.level,
    replace(coalesce(a.template, (SELECT max(template) FROM health_advice WHERE level = 'Unknown')),
            '{pollutant}', p.pollutant_id) AS advice
FROM (SELECT DISTINCT pollutant_id, level FROM ({{classify_health}})) p
LEFT JOIN health_advice a ON a.level = p.level
