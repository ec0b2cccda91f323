SELECT start_station, end_station, count(*)::BIGINT AS trips, sum(travel_time_s)::DOUBLE / count(*) AS mean_seconds
FROM valid GROUP BY ALL
