SELECT trips_in_day, count(*)::BIGINT AS rider_days FROM (
    SELECT user_day_code, count(*)::BIGINT AS trips_in_day FROM valid WHERE user_day_code IS NOT NULL GROUP BY 1
) GROUP BY trips_in_day
