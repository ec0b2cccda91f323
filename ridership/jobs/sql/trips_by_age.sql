SELECT code::INT AS age_range, sum(n)::BIGINT AS trips FROM (
    SELECT range AS code, 0 AS n FROM range(0, 7)
    UNION ALL SELECT age_range, 1 FROM scoped
) GROUP BY code
