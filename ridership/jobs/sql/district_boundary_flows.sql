, sides AS (
    SELECT start_station AS station, (end_station BETWEEN 64 AND 91)::INT AS internal_departures, (end_station NOT BETWEEN 64 AND 91)::INT AS outbound,
           0 AS internal_arrivals, 0 AS inbound
    FROM valid WHERE start_station BETWEEN 64 AND 91
    UNION ALL
    SELECT end_station, 0, 0, (start_station BETWEEN 64 AND 91)::INT, (start_station NOT BETWEEN 64 AND 91)::INT
    FROM valid WHERE end_station BETWEEN 64 AND 91
)
SELECT station, sum(internal_departures)::BIGINT AS internal_departures, sum(outbound)::BIGINT AS outbound,
       sum(internal_arrivals)::BIGINT AS internal_arrivals, sum(inbound)::BIGINT AS inbound
FROM sides GROUP BY station
