, monthly AS (SELECT start_station AS station, year, month, count(*)::BIGINT AS departures FROM valid GROUP BY ALL)
SELECT m.station, m.year, m.month, m.departures, coalesce(p.departures, 0)::BIGINT AS prev_year,
       CASE WHEN p.departures > 0 THEN (m.departures - p.departures) * 100.0::DOUBLE / p.departures END AS growth_pct
FROM monthly m LEFT JOIN monthly p ON p.station = m.station AND p.month = m.month AND p.year = m.year - 1
