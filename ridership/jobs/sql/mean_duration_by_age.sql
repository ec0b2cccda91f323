SELECT age_range, sum(travel_time_s)::DOUBLE / count(*) AS mean_seconds,
       sum(travel_time_s)::DOUBLE / count(*) / 60.0 AS mean_minutes
FROM scoped GROUP BY age_range
