-- Same-day city level of every other pollutant on the row pollutant's axis; DuckDB form.
WITH aligned AS ({{align_panel}}),
measured AS (
    SELECT city, date, 'aux_' || replace(lower(pollutant_id), '.', '') AS aux, avg_value FROM merged_days
    WHERE avg_value IS NOT NULL AND city IS NOT NULL AND date IS NOT NULL
      AND pollutant_id IN ('PM2.5', 'PM10', 'NO2', 'SO2', 'OZONE', 'NH3', 'CO')
),
levels AS (
    SELECT city, date,
        avg(avg_value) FILTER (WHERE aux = 'aux_pm25') AS aux_pm25, avg(avg_value) FILTER (WHERE aux = 'aux_pm10') AS aux_pm10,
        avg(avg_value) FILTER (WHERE aux = 'aux_no2') AS aux_no2, avg(avg_value) FILTER (WHERE aux = 'aux_so2') AS aux_so2,
        avg(avg_value) FILTER (WHERE aux = 'aux_ozone') AS aux_ozone, avg(avg_value) FILTER (WHERE aux = 'aux_nh3') AS aux_nh3,
        avg(avg_value) FILTER (WHERE aux = 'aux_co') AS aux_co
    FROM measured GROUP BY city, date
),
ever AS (
    SELECT c.pollutant_id,
        bool_or(m.aux = 'aux_pm25') AS h_pm25, bool_or(m.aux = 'aux_pm10') AS h_pm10, bool_or(m.aux = 'aux_no2') AS h_no2,
        bool_or(m.aux = 'aux_so2') AS h_so2, bool_or(m.aux = 'aux_ozone') AS h_ozone, bool_or(m.aux = 'aux_nh3') AS h_nh3,
        bool_or(m.aux = 'aux_co') AS h_co
    FROM (SELECT DISTINCT pollutant_id, city FROM aligned) c JOIN (SELECT DISTINCT city, aux FROM measured) m USING (city)
    GROUP BY c.pollutant_id
),
placed AS (
    SELECT a.pollutant_id, a.city, a.date, l.aux_pm25, l.aux_pm10, l.aux_no2, l.aux_so2, l.aux_ozone, l.aux_nh3, l.aux_co,
        row_number() OVER (PARTITION BY a.pollutant_id, a.city ORDER BY a.date) AS i
    FROM aligned a LEFT JOIN levels l ON l.city = a.city AND l.date = a.date
),
around AS (SELECT *, {{around:pollutant_id, city|aux_pm25,aux_pm10,aux_no2,aux_so2,aux_ozone,aux_nh3,aux_co}} FROM placed),
filled AS (SELECT pollutant_id, city, date, 'aux_' || replace(lower(pollutant_id), '.', '') AS own,
    {{ramp:aux_pm25,aux_pm10,aux_no2,aux_so2,aux_ozone,aux_nh3,aux_co}} FROM around)
SELECT f.pollutant_id, f.city, f.date,
    CASE WHEN own <> 'aux_pm25' AND coalesce(h_pm25, false) THEN coalesce(aux_pm25, 0) END AS aux_pm25,
    CASE WHEN own <> 'aux_pm10' AND coalesce(h_pm10, false) THEN coalesce(aux_pm10, 0) END AS aux_pm10,
    CASE WHEN own <> 'aux_no2' AND coalesce(h_no2, false) THEN coalesce(aux_no2, 0) END AS aux_no2,
    CASE WHEN own <> 'aux_so2' AND coalesce(h_so2, false) THEN coalesce(aux_so2, 0) END AS aux_so2,
    CASE WHEN own <> 'aux_ozone' AND coalesce(h_ozone, false) THEN coalesce(aux_ozone, 0) END AS aux_ozone,
    CASE WHEN own <> 'aux_nh3' AND coalesce(h_nh3, false) THEN coalesce(aux_nh3, 0) END AS aux_nh3,
    CASE WHEN own <> 'aux_co' AND coalesce(h_co, false) THEN coalesce(aux_co, 0) END AS aux_co
FROM filled f LEFT JOIN ever e USING (pollutant_id)
