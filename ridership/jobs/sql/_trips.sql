-- Shared prefix: history rows in the trip shape, valid trips and the default-district scope.
WITH log_trips AS (
    SELECT trip_oid,
           user_day_code,
           idunplug_station AS start_station,
           idplug_station AS end_station,
           CASE WHEN regexp_full_match(substr(struct_extract(unplug_hourTime, '$date'), 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime(substr(struct_extract(unplug_hourTime, '$date'), 1, 10), '%Y-%m-%d')::DATE END AS trip_date,
           travel_time AS travel_time_s,
           ageRange AS age_range,
           user_type,
           struct_extract(unplug_hourTime, '$date') AS date_text,
           zip_code,
           source_file,
           loaded_at
    FROM trip_log
),
valid AS (
    SELECT *,
           (isodow(trip_date) - 1)::INT AS weekday,
           month(trip_date)::INT AS month,
           year(trip_date)::INT AS year,
           CASE WHEN month(trip_date) * 100 + day(trip_date) BETWEEN 320 AND 620 THEN 'Primavera'
                WHEN month(trip_date) * 100 + day(trip_date) BETWEEN 621 AND 921 THEN 'Verano'
                WHEN month(trip_date) * 100 + day(trip_date) BETWEEN 922 AND 1220 THEN 'Otoño'
                ELSE 'Invierno' END AS season
    FROM log_trips
    WHERE start_station IS NOT NULL AND end_station IS NOT NULL AND trip_date IS NOT NULL
      AND travel_time_s IS NOT NULL AND age_range IS NOT NULL AND user_type IS NOT NULL
),
scoped AS (
    SELECT * FROM valid WHERE start_station BETWEEN 64 AND 91
)
