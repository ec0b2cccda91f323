SELECT year, month, count(*)::BIGINT AS trips, count(DISTINCT user_day_code)::BIGINT AS rider_days,
       CASE WHEN count(DISTINCT user_day_code) > 0 THEN count(user_day_code)::DOUBLE / count(DISTINCT user_day_code) END AS trips_per_rider_day
FROM valid GROUP BY year, month
