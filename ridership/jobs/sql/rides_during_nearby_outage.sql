, span AS (SELECT min(started_at) AS first, max(started_at) AS last FROM rides),
once AS (SELECT DISTINCT * FROM rides),
steps AS (
  SELECT *, lead(started_at) OVER bike AS next_started_at, row_number() OVER bike AS n
  FROM once WINDOW bike AS (PARTITION BY bike_id ORDER BY started_at, ride_id)
),
stays AS (
  SELECT * FROM (
    SELECT end_station AS station, ended_at AS begins, coalesce(next_started_at, last) AS ends FROM steps, span
    UNION ALL
    SELECT start_station, first, started_at FROM steps, span WHERE n = 1
  )
  WHERE station IS NOT NULL AND begins < ends
),
reached AS (
  SELECT *, max(ends) OVER (PARTITION BY station ORDER BY begins, ends ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS so_far
  FROM stays
),
named AS (SELECT start_station AS station FROM rides UNION SELECT end_station FROM rides WHERE end_station IS NOT NULL),
gaps AS (
  SELECT station, coalesce(so_far, first) AS a, begins AS b FROM reached, span
  UNION ALL
  SELECT station, coalesce(max(ends), any_value(first)), any_value(last) FROM named LEFT JOIN stays USING (station), span GROUP BY station
),
empty AS (SELECT station, a, b FROM gaps WHERE a < b),
hours AS (SELECT station, coalesce(sum(epoch(b) - epoch(a)), 0) / 3600 AS empty_hours FROM named LEFT JOIN empty USING (station) GROUP BY station),
pairs AS (
  SELECT a.station_id AS station, b.station_id AS neighbour
  FROM stations a JOIN stations b ON a.station_id <> b.station_id
  WHERE 2 * 6371000 * asin(sqrt(pow(sin(radians(a.latitude - b.latitude) / 2), 2)
    + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(a.longitude - b.longitude) / 2), 2))) <= 400
)
SELECT station AS empty_station, neighbour, empty_hours,
  (SELECT count(*) FROM once JOIN empty e ON e.station = pairs.station AND started_at >= a AND started_at < b WHERE start_station = neighbour) AS rides_then,
  (SELECT count(*) FROM once WHERE start_station = neighbour) AS rides_total
FROM pairs JOIN hours USING (station)
