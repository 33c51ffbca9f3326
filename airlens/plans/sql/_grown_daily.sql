-- The daily table over the history with the landed readings; DuckDB form.
WITH aq_readings AS (
    SELECT * FROM main.aq_readings
    UNION ALL BY NAME
    SELECT * EXCLUDE (page_offset, position) FROM ({{_landed_readings}}))
SELECT * FROM ({{clean_daily_readings}})
