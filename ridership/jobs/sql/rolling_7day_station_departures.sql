, daily AS (SELECT start_station AS station, trip_date, count(*) AS departures FROM valid GROUP BY ALL),
spans AS (SELECT station, unnest(generate_series(min(trip_date), max(trip_date), INTERVAL 1 DAY))::DATE AS trip_date FROM daily GROUP BY station),
filled AS (
    SELECT s.station, s.trip_date, coalesce(d.departures, 0)::BIGINT AS departures
    FROM spans s LEFT JOIN daily d ON d.station = s.station AND d.trip_date = s.trip_date
)
SELECT station, trip_date, departures,
       sum(departures) OVER (PARTITION BY station ORDER BY trip_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)::BIGINT AS rolling_7d
FROM filled
