, ends AS (
    SELECT start_station AS station, 1 AS dep, 0 AS arr FROM valid
    UNION ALL SELECT end_station, 0, 1 FROM valid
), agg AS (
    SELECT station, sum(dep)::BIGINT AS departures, sum(arr)::BIGINT AS arrivals FROM ends GROUP BY station
)
SELECT station, departures, arrivals, arrivals - departures AS net_flow,
       station IN (SELECT station_id FROM stations WHERE status = 'active') AS in_service
FROM agg
