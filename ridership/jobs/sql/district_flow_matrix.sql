, d AS (SELECT station_id, upper(trim(district)) AS district FROM stations WHERE district IS NOT NULL)
SELECT coalesce(o.district, '(NONE)') AS from_district, coalesce(t.district, '(NONE)') AS to_district, count(*)::BIGINT AS trips
FROM valid v LEFT JOIN d o ON o.station_id = v.start_station LEFT JOIN d t ON t.station_id = v.end_station
GROUP BY ALL
