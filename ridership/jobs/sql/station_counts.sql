SELECT 'weekday' AS dimension, 'origin' AS endpoint, weekday AS group_key, start_station AS station, count(*) AS trips FROM scoped GROUP BY ALL
UNION ALL SELECT 'weekday', 'destination', weekday, end_station, count(*) FROM scoped GROUP BY ALL
UNION ALL SELECT 'user_type', 'origin', user_type, start_station, count(*) FROM scoped GROUP BY ALL
UNION ALL SELECT 'user_type', 'destination', user_type, end_station, count(*) FROM scoped GROUP BY ALL
UNION ALL SELECT 'age_range', 'origin', age_range, start_station, count(*) FROM scoped GROUP BY ALL
UNION ALL SELECT 'age_range', 'destination', age_range, end_station, count(*) FROM scoped GROUP BY ALL
