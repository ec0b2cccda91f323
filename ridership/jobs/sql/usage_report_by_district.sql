, keyed AS (
    SELECT st.district AS k, v.* FROM valid v
    JOIN (SELECT station_id, upper(trim(district)) AS district FROM stations WHERE district IS NOT NULL) st
      ON st.station_id = v.start_station
), keys AS (
    SELECT DISTINCT upper(trim(district)) AS k FROM stations WHERE district IS NOT NULL
), cells AS (
    SELECT k, 'top_origin_by_weekday' AS section, weekday AS group_key, start_station AS station, count(*) AS trips FROM keyed GROUP BY ALL
    UNION ALL SELECT k, 'top_destination_by_weekday', weekday, end_station, count(*) FROM keyed GROUP BY ALL
    UNION ALL SELECT k, 'top_origin_by_user_type', user_type, start_station, count(*) FROM keyed GROUP BY ALL
    UNION ALL SELECT k, 'top_destination_by_user_type', user_type, end_station, count(*) FROM keyed GROUP BY ALL
    UNION ALL SELECT k, 'top_origin_by_age', age_range, start_station, count(*) FROM keyed GROUP BY ALL
    UNION ALL SELECT k, 'top_destination_by_age', age_range, end_station, count(*) FROM keyed GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY k, section, group_key ORDER BY trips DESC, station) AS rn FROM cells
), top_domain AS (
    SELECT keys.k, s.section, r.range AS group_key
    FROM keys,
         (VALUES ('top_origin_by_weekday', 7), ('top_destination_by_weekday', 7),
                 ('top_origin_by_user_type', 4), ('top_destination_by_user_type', 4),
                 ('top_origin_by_age', 7), ('top_destination_by_age', 7)) AS s(section, n),
         range(0, 7) AS r
    WHERE r.range < s.n
), top AS (
    SELECT d.k, d.section, d.group_key, r.station, coalesce(r.trips, 0) AS trips, NULL::DOUBLE AS value
    FROM top_domain d LEFT JOIN ranked r ON r.k = d.k AND r.section = d.section AND r.group_key = d.group_key AND r.rn = 1
), age_counts AS (
    SELECT k, code AS group_key, sum(n) AS trips FROM (
        SELECT keys.k, range AS code, 0 AS n FROM keys, range(0, 7) UNION ALL SELECT k, age_range, 1 FROM keyed
    ) GROUP BY k, code
), type_counts AS (
    SELECT k, code AS group_key, sum(n) AS trips FROM (
        SELECT keys.k, range AS code, 0 AS n FROM keys, range(0, 4) UNION ALL SELECT k, user_type, 1 FROM keyed
    ) GROUP BY k, code
), age_share AS (
    SELECT k, group_key, trips, sum(trips) OVER (PARTITION BY k) AS total FROM age_counts WHERE group_key BETWEEN 0 AND 6
), type_share AS (
    SELECT k, group_key, trips, sum(trips) OVER (PARTITION BY k) AS total FROM type_counts WHERE group_key BETWEEN 1 AND 3
), months AS (
    SELECT keys.k, m.range AS group_key, count(s.month) AS trips
    FROM keys CROSS JOIN range(1, 13) AS m LEFT JOIN keyed s ON s.k = keys.k AND s.month = m.range GROUP BY ALL
)
SELECT k AS district, section, group_key::INT AS group_key, station::BIGINT AS station, trips::BIGINT AS trips, value FROM (
    SELECT * FROM top
    UNION ALL SELECT k, 'trips_by_age', group_key, NULL, trips, NULL FROM age_counts
    UNION ALL SELECT k, 'trips_by_user_type', group_key, NULL, trips, NULL FROM type_counts
    UNION ALL SELECT k, 'trip_share_by_age', group_key, NULL, trips,
        CASE WHEN total > 0 THEN floor(trips * 1000.0::DOUBLE / total + 0.5) / 10.0 END FROM age_share
    UNION ALL SELECT k, 'trip_share_by_user_type', group_key, NULL, trips,
        CASE WHEN total > 0 THEN floor(trips * 1000.0::DOUBLE / total + 0.5) / 10.0 END FROM type_share
    UNION ALL SELECT k, 'mean_duration_by_age', age_range, NULL, NULL, sum(travel_time_s)::DOUBLE / count(*) / 60.0 FROM keyed GROUP BY k, age_range
    UNION ALL SELECT k, 'mean_duration_by_user_type', user_type, NULL, NULL, sum(travel_time_s)::DOUBLE / count(*) / 60.0 FROM keyed GROUP BY k, user_type
    UNION ALL SELECT k, 'trips_by_month', group_key, NULL, trips, NULL FROM months
        WHERE (SELECT count(DISTINCT month) FROM valid) = 12
)
