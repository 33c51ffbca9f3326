-- Latest-day min, max and avg per station and listed pollutant; DuckDB form.
WITH s AS ({{station_snapshot}}),
ranked AS (
    SELECT *, list_position(['PM2.5', 'PM10', 'NO2', 'NH3', 'SO2', 'CO', 'OZONE'], pollutant_id) AS display_rank,
        row_number() OVER (PARTITION BY station, pollutant_id
                           ORDER BY state ASC NULLS FIRST, date, min_value, max_value, avg_value) AS rn
    FROM s
)
SELECT station, pollutant_id, CAST(display_rank AS INTEGER) AS display_rank, date, min_value, max_value, avg_value
FROM ranked WHERE rn = 1 AND display_rank IS NOT NULL
