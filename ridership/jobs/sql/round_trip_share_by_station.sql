SELECT start_station AS station, count(*)::BIGINT AS trips,
       count(*) FILTER (WHERE start_station = end_station)::BIGINT AS round_trips,
       (count(*) FILTER (WHERE start_station = end_station))::DOUBLE / count(*) AS round_trip_share
FROM valid GROUP BY start_station
