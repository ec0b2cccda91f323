SELECT least(start_station, end_station) AS station_a, greatest(start_station, end_station) AS station_b,
       count(*) FILTER (WHERE start_station < end_station)::BIGINT AS a_to_b,
       count(*) FILTER (WHERE start_station > end_station)::BIGINT AS b_to_a,
       (count(*) FILTER (WHERE start_station < end_station) - count(*) FILTER (WHERE start_station > end_station))::BIGINT AS net
FROM valid WHERE start_station <> end_station
GROUP BY 1, 2
