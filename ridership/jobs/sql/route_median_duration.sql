SELECT start_station, end_station, count(*)::BIGINT AS trips,
       quantile_disc(travel_time_s, 0.5)::BIGINT AS median_seconds,
       quantile_disc(travel_time_s, 0.9)::BIGINT AS p90_seconds,
       min(travel_time_s) AS min_seconds, max(travel_time_s) AS max_seconds
FROM valid GROUP BY ALL HAVING count(*) >= 30
