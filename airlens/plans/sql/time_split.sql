-- Train, validation and test dates per pollutant by truncated double products; DuckDB form.
WITH d AS (SELECT DISTINCT pollutant_id, date FROM ({{drop_incomplete}})),
r AS (SELECT *, row_number() OVER (PARTITION BY pollutant_id ORDER BY date) AS rn,
             count(*) OVER (PARTITION BY pollutant_id) AS n FROM d)
SELECT pollutant_id, date,
    CASE WHEN rn <= floor(n * 0.7::DOUBLE) THEN 'train'
         WHEN rn <= floor(n * 0.7::DOUBLE) + floor(n * 0.15::DOUBLE) THEN 'validation' ELSE 'test' END AS split
FROM r
