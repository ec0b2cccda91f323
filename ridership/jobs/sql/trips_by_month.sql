SELECT m.range::INT AS month, count(s.month)::BIGINT AS trips
FROM range(1, 13) AS m LEFT JOIN scoped s ON s.month = m.range
GROUP BY m.range
