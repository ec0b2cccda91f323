, cells AS (
    SELECT s.season, w.range::INT AS weekday
    FROM (VALUES ('Primavera'), ('Verano'), ('Otoño'), ('Invierno')) s(season), range(0, 7) w
)
SELECT c.season, c.weekday, count(v.weekday)::BIGINT AS trips,
       CASE WHEN count(v.weekday) > 0 THEN sum(v.travel_time_s)::DOUBLE / count(v.weekday) / 60.0 END AS mean_minutes
FROM cells c LEFT JOIN valid v ON v.season = c.season AND v.weekday = c.weekday
GROUP BY ALL
