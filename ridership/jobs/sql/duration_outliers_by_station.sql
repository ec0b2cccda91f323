SELECT start_station AS station, count(*)::BIGINT AS trips,
       count(*) FILTER (WHERE travel_time_s < 0)::BIGINT AS negative,
       count(*) FILTER (WHERE travel_time_s >= 0 AND travel_time_s < 60)::BIGINT AS under_minute,
       count(*) FILTER (WHERE travel_time_s > 86400)::BIGINT AS over_day,
       (count(*) FILTER (WHERE travel_time_s < 60 OR travel_time_s > 86400))::DOUBLE / count(*) AS outlier_share
FROM valid GROUP BY start_station
