SELECT code::INT AS user_type, sum(n)::BIGINT AS trips FROM (
    SELECT range AS code, 0 AS n FROM range(0, 4)
    UNION ALL SELECT user_type, 1 FROM scoped
) GROUP BY code
