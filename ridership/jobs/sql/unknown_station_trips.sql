, ends AS (
    SELECT start_station AS station, trip_date, 1 AS dep, 0 AS arr FROM valid
    UNION ALL SELECT end_station, trip_date, 0, 1 FROM valid
)
SELECT station, sum(dep)::BIGINT AS as_origin, sum(arr)::BIGINT AS as_destination, min(trip_date) AS first_date, max(trip_date) AS last_date
FROM ends WHERE station NOT IN (SELECT station_id FROM stations WHERE station_id IS NOT NULL) GROUP BY station
