, cleaned AS (
    SELECT source_file, line_no,
           regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '^[\t\n\x0B\f\r ]+|[\t\n\x0B\f\r ]+$', '', 'g') AS t
    FROM trip_lines
    WHERE source_file LIKE '%.json' AND source_file NOT LIKE '%/%'
), objects AS (
    SELECT * FROM cleaned WHERE json_valid(t) AND json_type(t) = 'OBJECT'
), fields AS (
    SELECT source_file, line_no,
           json_extract_string(t, '$._id."$oid"') AS trip_oid,
           json_exists(t, '$.user_day_code') AS has_code,
           json_extract_string(t, '$.user_day_code') AS user_day_code,
           CASE WHEN json_type(t, '$.idunplug_station') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(t, '$.idunplug_station') AS BIGINT)
                WHEN json_type(t, '$.idunplug_station') = 'VARCHAR' AND regexp_full_match(json_extract_string(t, '$.idunplug_station'), '-?[0-9]+')
                THEN TRY_CAST(json_extract_string(t, '$.idunplug_station') AS BIGINT) END AS start_station,
           CASE WHEN json_type(t, '$.idplug_station') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(t, '$.idplug_station') AS BIGINT)
                WHEN json_type(t, '$.idplug_station') = 'VARCHAR' AND regexp_full_match(json_extract_string(t, '$.idplug_station'), '-?[0-9]+')
                THEN TRY_CAST(json_extract_string(t, '$.idplug_station') AS BIGINT) END AS end_station,
           CASE WHEN json_type(t, '$.travel_time') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(t, '$.travel_time') AS BIGINT)
                WHEN json_type(t, '$.travel_time') = 'VARCHAR' AND regexp_full_match(json_extract_string(t, '$.travel_time'), '-?[0-9]+')
                THEN TRY_CAST(json_extract_string(t, '$.travel_time') AS BIGINT) END AS travel_time_s,
           CASE WHEN json_type(t, '$.ageRange') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(t, '$.ageRange') AS INT)
                WHEN json_type(t, '$.ageRange') = 'VARCHAR' AND regexp_full_match(json_extract_string(t, '$.ageRange'), '-?[0-9]+')
                THEN TRY_CAST(json_extract_string(t, '$.ageRange') AS INT) END AS age_range,
           CASE WHEN json_type(t, '$.user_type') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(t, '$.user_type') AS INT)
                WHEN json_type(t, '$.user_type') = 'VARCHAR' AND regexp_full_match(json_extract_string(t, '$.user_type'), '-?[0-9]+')
                THEN TRY_CAST(json_extract_string(t, '$.user_type') AS INT) END AS user_type,
           CASE WHEN json_type(t, '$.unplug_hourTime') = 'OBJECT' THEN json_extract_string(t, '$.unplug_hourTime."$date"') END AS date_text
    FROM objects
), dated AS (
    SELECT *,
           CASE WHEN regexp_full_match(substr(date_text, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime(substr(date_text, 1, 10), '%Y-%m-%d')::DATE END AS trip_date
    FROM fields
)
SELECT source_file, line_no, trip_oid, user_day_code, start_station, end_station, trip_date, travel_time_s, age_range, user_type
FROM dated
WHERE has_code AND start_station IS NOT NULL AND end_station IS NOT NULL AND travel_time_s IS NOT NULL
  AND age_range IS NOT NULL AND user_type IS NOT NULL AND trip_date IS NOT NULL
