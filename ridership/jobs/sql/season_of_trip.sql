SELECT trip_oid, trip_date,
       CASE WHEN trip_date IS NULL THEN NULL
            WHEN month(trip_date) * 100 + day(trip_date) BETWEEN 320 AND 620 THEN 'Primavera'
            WHEN month(trip_date) * 100 + day(trip_date) BETWEEN 621 AND 921 THEN 'Verano'
            WHEN month(trip_date) * 100 + day(trip_date) BETWEEN 922 AND 1220 THEN 'Otoño'
            ELSE 'Invierno' END AS season
FROM log_trips
