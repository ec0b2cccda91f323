, per AS (
    SELECT user_day_code, count(*)::BIGINT AS trips, sum(travel_time_s)::BIGINT AS total_seconds,
           min(trip_date) AS first_date, max(trip_date) AS last_date
    FROM valid WHERE user_day_code IS NOT NULL GROUP BY 1
), st AS (
    SELECT user_day_code, count(DISTINCT station)::BIGINT AS stations FROM (
        SELECT user_day_code, start_station AS station FROM valid WHERE user_day_code IS NOT NULL
        UNION ALL SELECT user_day_code, end_station FROM valid WHERE user_day_code IS NOT NULL
    ) GROUP BY 1
)
SELECT per.*, st.stations FROM per JOIN st USING (user_day_code)
