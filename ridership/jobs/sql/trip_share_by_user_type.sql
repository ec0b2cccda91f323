, counts AS (
    SELECT d.range::INT AS user_type, count(s.user_type)::BIGINT AS trips
    FROM range(1, 4) AS d LEFT JOIN scoped s ON s.user_type = d.range GROUP BY d.range
)
SELECT user_type, trips,
       CASE WHEN sum(trips) OVER () > 0
            THEN floor(trips * 1000.0::DOUBLE / sum(trips) OVER () + 0.5) / 10.0 END AS share_pct
FROM counts
