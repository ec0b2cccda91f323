SELECT count(DISTINCT month)::BIGINT AS months_present, count(DISTINCT month) = 12 AS is_full_year
FROM valid
