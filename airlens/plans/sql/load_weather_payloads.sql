-- Latest weather answer per station flattened to one row per valid date; DuckDB form.
WITH latest AS (SELECT station, arg_max(daily, fetched_at) AS daily FROM weather_payloads GROUP BY station),
days AS (
    SELECT station, daily, unnest(range(1, len(daily.time) + 1)) AS i, unnest(daily.time) AS t
    FROM latest WHERE daily IS NOT NULL AND daily.time IS NOT NULL
)
SELECT station, CAST(try_strptime(t, '%Y-%m-%d') AS DATE) AS date,
    daily.temperature_2m_mean[i] AS temperature, daily.relative_humidity_2m_mean[i] AS humidity,
    daily.wind_speed_10m_max[i] AS wind_speed, daily.wind_direction_10m_dominant[i] AS wind_direction
FROM days WHERE regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(t, '%Y-%m-%d') IS NOT NULL
