, span AS (SELECT min(started_at) AS first, max(started_at) AS last FROM rides),
steps AS (
  SELECT *,
    lead(started_at) OVER bike AS next_started_at,
    row_number() OVER bike AS n
  FROM (SELECT DISTINCT * FROM rides)
  WINDOW bike AS (PARTITION BY bike_id ORDER BY started_at, ride_id)
),
stays AS (
  SELECT * FROM (
    SELECT end_station AS station, ended_at AS begins, coalesce(next_started_at, last) AS ends FROM steps, span
    UNION ALL
    SELECT start_station, first, started_at FROM steps, span WHERE n = 1
  )
  WHERE station IS NOT NULL AND begins < ends
),
-- How far the stays before each one reach; a gap lies between that and its begin.
reached AS (
  SELECT *, max(ends) OVER (PARTITION BY station ORDER BY begins, ends ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS so_far
  FROM stays
),
places AS (SELECT start_station AS station FROM rides UNION SELECT end_station FROM rides WHERE end_station IS NOT NULL),
gaps AS (
  SELECT station, coalesce(so_far, first) AS a, begins AS b FROM reached, span
  UNION ALL
  SELECT station, coalesce(max(ends), any_value(first)), any_value(last) FROM places LEFT JOIN stays USING (station), span GROUP BY station
),
empty AS (SELECT station, sum(epoch(b) - epoch(a)) AS seconds, count(*) AS spells FROM gaps WHERE a < b GROUP BY station),
stood AS (SELECT station, sum(epoch(ends) - epoch(begins)) AS seconds FROM stays GROUP BY station)
SELECT station, coalesce(stood.seconds, 0) / 3600 AS bike_hours, coalesce(empty.seconds, 0) / 3600 AS empty_hours,
  coalesce(spells, 0) AS empty_spells
FROM places LEFT JOIN stood USING (station) LEFT JOIN empty USING (station)
