, monthly AS (SELECT year, month, start_station AS station, count(*)::BIGINT AS departures FROM valid GROUP BY ALL)
SELECT year, month, station_rank, station, departures FROM (
    SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY departures DESC, station)::INT AS station_rank FROM monthly
) WHERE station_rank <= 10
