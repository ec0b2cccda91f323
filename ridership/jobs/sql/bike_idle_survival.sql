, steps AS (
  SELECT *, lead(started_at) OVER bike AS next_started_at, lead(start_station) OVER bike AS next_station
  FROM (SELECT DISTINCT * FROM rides)
  WINDOW bike AS (PARTITION BY bike_id ORDER BY started_at, ride_id)
),
stays AS (
  SELECT end_station AS station, next_started_at IS NOT NULL AS finished,
    epoch(coalesce(next_started_at, (SELECT max(started_at) FROM rides)) - ended_at)::BIGINT AS length
  FROM steps
  WHERE end_station IS NOT NULL AND ended_at IS NOT NULL AND (next_started_at IS NULL OR next_station = end_station)
),
lengths AS (SELECT station, length, count(*) AS n, count(*) FILTER (finished) AS f FROM stays WHERE length >= 0 GROUP BY ALL),
-- Each length with all those up to it, and each of these with the stays at least as long.
risk AS (SELECT a.station, a.length, any_value(a.f) AS f, sum(b.n) AS r FROM lengths a JOIN lengths b ON a.station = b.station AND b.length >= a.length GROUP BY a.station, a.length),
curve AS (SELECT a.station, a.length, product(1 - b.f / b.r) AS s FROM risk a JOIN risk b ON a.station = b.station AND b.length <= a.length GROUP BY a.station, a.length)
SELECT station, sum(n)::BIGINT AS stays, sum(n - f)::BIGINT AS unfinished,
  min(length) FILTER (s <= 0.5 + 1e-9) / 3600 AS median_hours,
  coalesce(min(s) FILTER (length <= 86400), 1) AS still_after_24h
FROM lengths JOIN curve USING (station, length) GROUP BY station
