, binned AS (
    SELECT CASE WHEN travel_time_s < 0 THEN -5 WHEN travel_time_s >= 10800 THEN 180
                ELSE floor(travel_time_s / 300)::INT * 5 END AS b FROM valid
)
SELECT r.range::INT AS bin_start_minutes, count(b.b)::BIGINT AS trips
FROM range(-5, 185, 5) r LEFT JOIN binned b ON b.b = r.range GROUP BY r.range
