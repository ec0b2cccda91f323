SELECT trip_oid, count(*)::BIGINT AS rows,
       count(DISTINCT (user_day_code, start_station, end_station, date_text, travel_time_s, age_range, user_type))::BIGINT AS versions,
       min(loaded_at)::TIMESTAMP AS first_loaded_at, max(loaded_at)::TIMESTAMP AS last_loaded_at,
       count(DISTINCT source_file)::BIGINT AS files
FROM log_trips GROUP BY trip_oid HAVING count(*) >= 2
