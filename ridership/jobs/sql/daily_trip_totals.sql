, daily AS (SELECT trip_date, count(*) AS trips, count(DISTINCT user_day_code) AS riders, sum(travel_time_s) AS secs FROM valid GROUP BY 1),
span AS (SELECT unnest(generate_series(min(trip_date), max(trip_date), INTERVAL 1 DAY))::DATE AS trip_date FROM daily)
SELECT s.trip_date, coalesce(d.trips, 0)::BIGINT AS trips, coalesce(d.riders, 0)::BIGINT AS rider_days,
       CASE WHEN d.trips > 0 THEN d.secs::DOUBLE / d.trips / 60.0 END AS mean_minutes
FROM span s LEFT JOIN daily d ON d.trip_date = s.trip_date
