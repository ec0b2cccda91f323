SELECT start_station AS station, user_day_code, end_station AS other_station, trip_date
FROM scoped WHERE age_range = 4
