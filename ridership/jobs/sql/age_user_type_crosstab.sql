, ages AS (SELECT range::INT AS age_range FROM range(0, 7) UNION SELECT DISTINCT age_range FROM valid)
SELECT a.age_range,
       count(v.user_type) FILTER (WHERE v.user_type = 0)::BIGINT AS trips_type_0,
       count(v.user_type) FILTER (WHERE v.user_type = 1)::BIGINT AS trips_type_1,
       count(v.user_type) FILTER (WHERE v.user_type = 2)::BIGINT AS trips_type_2,
       count(v.user_type) FILTER (WHERE v.user_type = 3)::BIGINT AS trips_type_3,
       count(v.user_type) FILTER (WHERE v.user_type NOT BETWEEN 0 AND 3)::BIGINT AS trips_other
FROM ages a LEFT JOIN valid v ON v.age_range = a.age_range GROUP BY a.age_range
