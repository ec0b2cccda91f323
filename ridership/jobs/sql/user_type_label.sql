SELECT trip_oid, user_type,
       CASE user_type WHEN 0 THEN 'unknown' WHEN 1 THEN 'annual pass' WHEN 2 THEN 'occasional' WHEN 3 THEN 'staff' END AS user_type_label
FROM log_trips
