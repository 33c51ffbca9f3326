-- Trimmed names and states, upper-case pollutant defaulting to PM2.5, column-safe key; DuckDB form.
SELECT request_id, coalesce(regexp_replace(station_name, '^\s+|\s+$', '', 'g'), '') AS name,
    coalesce(regexp_replace(state, '^\s+|\s+$', '', 'g'), '') AS state,
    coalesce(upper(pollutant), 'PM2.5') AS pollutant,
    replace(lower(coalesce(upper(pollutant), 'PM2.5')), '.', '') AS poll_key
FROM forecast_requests
