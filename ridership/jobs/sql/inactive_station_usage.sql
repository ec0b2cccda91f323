, ends AS (
    SELECT start_station AS station, trip_date, 1 AS dep, 0 AS arr FROM valid
    UNION ALL SELECT end_station, trip_date, 0, 1 FROM valid
)
SELECT s.station_id AS station, s.status, coalesce(sum(e.dep), 0)::BIGINT AS departures, coalesce(sum(e.arr), 0)::BIGINT AS arrivals,
       max(e.trip_date) AS last_trip_date
FROM stations s LEFT JOIN ends e ON e.station = s.station_id
WHERE s.status <> 'active' GROUP BY s.station_id, s.status
