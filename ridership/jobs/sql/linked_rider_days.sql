, coded AS (SELECT row_number() OVER () AS rid, * FROM valid WHERE user_day_code IS NOT NULL),
days AS (SELECT user_day_code, count(*) AS n, min(trip_date) AS first_date FROM coded GROUP BY 1),
linked AS (
    SELECT DISTINCT a.user_day_code FROM coded a JOIN coded b
      ON a.user_day_code = b.user_day_code AND a.start_station = b.end_station AND a.rid <> b.rid
)
SELECT year(first_date)::INT AS year, month(first_date)::INT AS month, count(*)::BIGINT AS rider_days,
       count(*) FILTER (WHERE n >= 2)::BIGINT AS multi,
       count(l.user_day_code)::BIGINT AS linked,
       CASE WHEN count(*) FILTER (WHERE n >= 2) > 0 THEN count(l.user_day_code)::DOUBLE / count(*) FILTER (WHERE n >= 2) END AS linked_share
FROM days d LEFT JOIN linked l USING (user_day_code) GROUP BY ALL
