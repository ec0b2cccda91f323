, routes AS (SELECT start_station, end_station, count(*)::BIGINT AS trips FROM valid GROUP BY ALL)
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY trips DESC, start_station, end_station)::INT AS route_rank, start_station, end_station, trips
    FROM routes
) WHERE route_rank <= 20
