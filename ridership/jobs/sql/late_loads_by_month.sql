, dated AS (
    SELECT trip_date, (epoch(loaded_at) - epoch((date_trunc('month', trip_date) + INTERVAL 1 MONTH)::DATE::TIMESTAMP)) / 86400.0 AS lag_days
    FROM log_trips WHERE trip_date IS NOT NULL
)
SELECT year(trip_date)::INT AS year, month(trip_date)::INT AS month, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE lag_days > 10)::BIGINT AS late_rows, max(lag_days)::DOUBLE AS max_lag_days
FROM dated GROUP BY ALL
