, monthly AS (
    SELECT date_trunc('month', trip_date)::DATE AS m, count(*) AS trips, sum(travel_time_s) AS secs FROM valid GROUP BY 1
), span AS (
    SELECT unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH))::DATE AS m FROM monthly
)
SELECT year(s.m)::INT AS year, month(s.m)::INT AS month, coalesce(t.trips, 0)::BIGINT AS trips,
       CASE WHEN t.trips > 0 THEN t.secs::DOUBLE / t.trips / 60.0 END AS mean_minutes
FROM span s LEFT JOIN monthly t ON t.m = s.m
