, counts AS (
    SELECT d.range::INT AS age_range, count(s.age_range)::BIGINT AS trips
    FROM range(0, 7) AS d LEFT JOIN scoped s ON s.age_range = d.range GROUP BY d.range
)
SELECT age_range, trips,
       CASE WHEN sum(trips) OVER () > 0
            THEN floor(trips * 1000.0::DOUBLE / sum(trips) OVER () + 0.5) / 10.0 END AS share_pct
FROM counts
