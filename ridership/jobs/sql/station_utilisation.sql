, monthly AS (SELECT start_station AS station, year, month, count(*)::BIGINT AS departures FROM valid GROUP BY ALL)
SELECT m.station, m.year, m.month, m.departures, day(last_day(make_date(m.year, m.month, 1)))::INT AS days,
       CASE WHEN s.total_docks * day(last_day(make_date(m.year, m.month, 1))) <> 0
            THEN m.departures::DOUBLE / (s.total_docks * day(last_day(make_date(m.year, m.month, 1)))) END AS per_dock_day
FROM monthly m JOIN stations s ON s.station_id = m.station
