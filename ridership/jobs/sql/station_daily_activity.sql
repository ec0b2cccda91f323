, ends AS (
    SELECT start_station AS station, trip_date, 1 AS dep, 0 AS arr FROM valid
    UNION ALL SELECT end_station, trip_date, 0, 1 FROM valid
)
SELECT station, trip_date, sum(dep)::BIGINT AS departures, sum(arr)::BIGINT AS arrivals, (sum(arr) - sum(dep))::BIGINT AS net_flow
FROM ends GROUP BY ALL
