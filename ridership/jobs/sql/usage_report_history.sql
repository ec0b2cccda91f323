, cells AS (
    SELECT 'top_origin_by_weekday' AS section, weekday AS group_key, start_station AS station, count(*) AS trips FROM scoped GROUP BY ALL
    UNION ALL SELECT 'top_destination_by_weekday', weekday, end_station, count(*) FROM scoped GROUP BY ALL
    UNION ALL SELECT 'top_origin_by_user_type', user_type, start_station, count(*) FROM scoped GROUP BY ALL
    UNION ALL SELECT 'top_destination_by_user_type', user_type, end_station, count(*) FROM scoped GROUP BY ALL
    UNION ALL SELECT 'top_origin_by_age', age_range, start_station, count(*) FROM scoped GROUP BY ALL
    UNION ALL SELECT 'top_destination_by_age', age_range, end_station, count(*) FROM scoped GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY section, group_key ORDER BY trips DESC, station) AS rn FROM cells
), top_domain AS (
    SELECT s.section, r.range AS group_key
    FROM (VALUES ('top_origin_by_weekday', 7), ('top_destination_by_weekday', 7),
                 ('top_origin_by_user_type', 4), ('top_destination_by_user_type', 4),
                 ('top_origin_by_age', 7), ('top_destination_by_age', 7)) AS s(section, n),
         range(0, 7) AS r
    WHERE r.range < s.n
), top AS (
    SELECT d.section, d.group_key, r.station, coalesce(r.trips, 0) AS trips, NULL::DOUBLE AS value
    FROM top_domain d LEFT JOIN ranked r ON r.section = d.section AND r.group_key = d.group_key AND r.rn = 1
), age_counts AS (
    SELECT code AS group_key, sum(n) AS trips FROM (
        SELECT range AS code, 0 AS n FROM range(0, 7) UNION ALL SELECT age_range, 1 FROM scoped
    ) GROUP BY code
), type_counts AS (
    SELECT code AS group_key, sum(n) AS trips FROM (
        SELECT range AS code, 0 AS n FROM range(0, 4) UNION ALL SELECT user_type, 1 FROM scoped
    ) GROUP BY code
), age_share AS (
    SELECT group_key, trips, sum(trips) OVER () AS total FROM age_counts WHERE group_key BETWEEN 0 AND 6
), type_share AS (
    SELECT group_key, trips, sum(trips) OVER () AS total FROM type_counts WHERE group_key BETWEEN 1 AND 3
), months AS (
    SELECT m.range AS group_key, count(s.month) AS trips FROM range(1, 13) AS m LEFT JOIN scoped s ON s.month = m.range GROUP BY m.range
)
SELECT section, group_key::INT AS group_key, station::BIGINT AS station, trips::BIGINT AS trips, value FROM (
    SELECT * FROM top
    UNION ALL SELECT 'trips_by_age', group_key, NULL, trips, NULL FROM age_counts
    UNION ALL SELECT 'trips_by_user_type', group_key, NULL, trips, NULL FROM type_counts
    UNION ALL SELECT 'trip_share_by_age', group_key, NULL, trips,
        CASE WHEN total > 0 THEN floor(trips * 1000.0::DOUBLE / total + 0.5) / 10.0 END FROM age_share
    UNION ALL SELECT 'trip_share_by_user_type', group_key, NULL, trips,
        CASE WHEN total > 0 THEN floor(trips * 1000.0::DOUBLE / total + 0.5) / 10.0 END FROM type_share
    UNION ALL SELECT 'mean_duration_by_age', age_range, NULL, NULL, sum(travel_time_s)::DOUBLE / count(*) / 60.0 FROM scoped GROUP BY age_range
    UNION ALL SELECT 'mean_duration_by_user_type', user_type, NULL, NULL, sum(travel_time_s)::DOUBLE / count(*) / 60.0 FROM scoped GROUP BY user_type
    UNION ALL SELECT 'trips_by_month', group_key, NULL, trips, NULL FROM months
        WHERE (SELECT count(DISTINCT month) FROM valid) = 12
)
