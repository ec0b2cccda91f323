, legacy AS (
    SELECT *,
           (isodow(try_strptime(printf('2017-%02d-%02d', month(trip_date), day(trip_date)), '%Y-%m-%d')::DATE) - 1)::INT AS weekday_2017
    FROM scoped
), cells AS (
    SELECT 'departures_by_weekday' AS section, weekday_2017 AS group_key, end_station AS station, count(*) AS trips FROM legacy WHERE weekday_2017 IS NOT NULL GROUP BY ALL
    UNION ALL SELECT 'arrivals_by_weekday', weekday_2017, start_station, count(*) FROM legacy WHERE weekday_2017 IS NOT NULL GROUP BY ALL
    UNION ALL SELECT 'departures_by_user_type', user_type, start_station, count(*) FROM legacy GROUP BY ALL
    UNION ALL SELECT 'arrivals_by_user_type', user_type, start_station, count(*) FROM legacy GROUP BY ALL
    UNION ALL SELECT 'departures_by_age', age_range, start_station, count(*) FROM legacy GROUP BY ALL
    UNION ALL SELECT 'arrivals_by_age', age_range, end_station, count(*) FROM legacy GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY section, group_key ORDER BY trips DESC, station) AS rn,
           count(*) OVER (PARTITION BY section, group_key) AS n_stations
    FROM cells
), domain AS (
    SELECT s.section, r.range AS group_key, s.min_stations
    FROM (VALUES ('departures_by_weekday', 7, 1), ('arrivals_by_weekday', 7, 1),
                 ('departures_by_user_type', 4, 2), ('arrivals_by_user_type', 4, 2),
                 ('departures_by_age', 7, 2), ('arrivals_by_age', 7, 2)) AS s(section, n, min_stations),
         range(0, 7) AS r
    WHERE r.range < s.n
)
SELECT d.section, d.group_key::INT AS group_key,
       CASE WHEN r.n_stations >= d.min_stations THEN r.station END::BIGINT AS station,
       CASE WHEN r.n_stations >= d.min_stations THEN r.trips ELSE 0 END::BIGINT AS trips
FROM domain d LEFT JOIN ranked r ON r.section = d.section AND r.group_key = d.group_key AND r.rn = 1
