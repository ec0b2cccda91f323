, one_each AS (SELECT DISTINCT * FROM rides),
steps AS (
  SELECT *,
    lead(start_station) OVER bike AS next_station,
    lead(started_at) OVER bike AS next_started_at
  FROM one_each
  WINDOW bike AS (PARTITION BY bike_id ORDER BY started_at, ride_id)
)
SELECT ride_id, bike_id, end_station AS from_station, next_station AS to_station,
  ended_at AS left_at, next_started_at AS found_at
FROM steps
WHERE end_station <> next_station
