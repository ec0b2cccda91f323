, pairs AS (
  SELECT a.station_id AS station, b.station_id AS other, b.status AS other_status,
    2 * 6371000 * asin(sqrt(pow(sin(radians(a.latitude - b.latitude) / 2), 2)
      + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(a.longitude - b.longitude) / 2), 2))) AS metres
  FROM stations a JOIN stations b ON a.station_id <> b.station_id
)
SELECT station, other, metres, other_status,
  (SELECT count(*) FROM valid WHERE start_station = station) AS departures,
  (SELECT count(*) FROM valid WHERE end_station = station) AS arrivals
FROM pairs WHERE metres <= 400
