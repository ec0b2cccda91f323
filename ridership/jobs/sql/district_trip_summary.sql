, d AS (SELECT station_id, upper(trim(district)) AS district FROM stations WHERE district IS NOT NULL),
flows AS (
    SELECT coalesce(o.district, '(NONE)') AS from_district, coalesce(t.district, '(NONE)') AS to_district, v.travel_time_s
    FROM valid v LEFT JOIN d o ON o.station_id = v.start_station LEFT JOIN d t ON t.station_id = v.end_station
), sides AS (
    SELECT from_district AS district, 1 AS dep, 0 AS arr, (from_district = to_district)::INT AS internal, travel_time_s AS secs FROM flows
    UNION ALL SELECT to_district, 0, 1, 0, NULL FROM flows
)
SELECT district, sum(dep)::BIGINT AS departures, sum(arr)::BIGINT AS arrivals, sum(internal)::BIGINT AS internal,
       CASE WHEN sum(dep) > 0 THEN sum(secs)::DOUBLE / sum(dep) / 60.0 END AS mean_minutes
FROM sides GROUP BY district
