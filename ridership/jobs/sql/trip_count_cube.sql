SELECT weekday, user_type, age_range, count(*)::BIGINT AS trips, sum(travel_time_s)::DOUBLE / count(*) / 60.0 AS mean_minutes
FROM valid GROUP BY CUBE (weekday, user_type, age_range)
