SELECT trip_oid, user_day_code, start_station, end_station, trip_date, travel_time_s, age_range, user_type
FROM scoped
