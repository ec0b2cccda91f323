SELECT trip_oid, trip_date,
       (isodow(trip_date) - 1)::INT AS weekday,
       day(trip_date)::INT AS day,
       month(trip_date)::INT AS month,
       year(trip_date)::INT AS year
FROM log_trips
