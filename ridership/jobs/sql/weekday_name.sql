SELECT trip_oid, trip_date, (isodow(trip_date) - 1)::INT AS weekday,
       ['Lunes', 'Martes', 'Miércoles', 'Jueves', 'Viernes', 'Sábado', 'Domingo'][isodow(trip_date)] AS weekday_name
FROM log_trips
