SELECT source_file, count(*)::BIGINT AS rows, count(DISTINCT trip_oid)::BIGINT AS distinct_oids,
       count(*) FILTER (WHERE user_day_code IS NULL)::BIGINT AS null_code,
       count(*) FILTER (WHERE end_station IS NULL)::BIGINT AS null_destination,
       count(*) FILTER (WHERE travel_time_s IS NULL)::BIGINT AS null_duration,
       count(*) FILTER (WHERE age_range IS NULL)::BIGINT AS null_age,
       count(*) FILTER (WHERE trip_date IS NULL)::BIGINT AS bad_date,
       count(*) FILTER (WHERE (age_range IS NOT NULL AND age_range NOT BETWEEN 0 AND 6) OR (user_type IS NOT NULL AND user_type NOT BETWEEN 0 AND 3))::BIGINT AS odd_codes,
       count(*) FILTER (WHERE travel_time_s < 0)::BIGINT AS negative_duration,
       count(*) FILTER (WHERE start_station IS NULL OR end_station IS NULL OR travel_time_s IS NULL OR age_range IS NULL OR user_type IS NULL OR trip_date IS NULL)::BIGINT AS invalid_rows
FROM log_trips GROUP BY source_file
