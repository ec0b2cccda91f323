SELECT trip_oid, age_range,
       CASE age_range WHEN 0 THEN 'unknown' WHEN 1 THEN '0-16' WHEN 2 THEN '17-18' WHEN 3 THEN '19-26'
                      WHEN 4 THEN '27-40' WHEN 5 THEN '41-65' WHEN 6 THEN '66+' END AS age_range_label
FROM log_trips
