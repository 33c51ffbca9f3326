-- Month, Monday-based day of week, day of year and weekend flag per date; DuckDB form.
SELECT date, CAST(month(date) AS INTEGER) AS month, CAST(isodow(date) - 1 AS INTEGER) AS dayofweek,
    CAST(dayofyear(date) AS INTEGER) AS dayofyear, CAST(isodow(date) >= 6 AS INTEGER) AS is_weekend
FROM (SELECT DISTINCT date FROM merged_days)
