, counts AS (
    SELECT age_range AS code, end_station AS station, count(*) AS trips FROM scoped GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY code ORDER BY trips DESC, station) AS rn FROM counts
)
SELECT d.range::INT AS age_range, r.station::BIGINT AS station, coalesce(r.trips, 0)::BIGINT AS trips
FROM range(0, 7) AS d
LEFT JOIN ranked r ON r.code = d.range AND r.rn = 1
