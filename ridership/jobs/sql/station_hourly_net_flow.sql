, hours AS (
    SELECT start_station, end_station, substr(date_text, 12, 2)::INT AS hour FROM valid
    WHERE substr(date_text, 11, 1) = 'T' AND regexp_full_match(substr(date_text, 12, 2), '[0-9]{2}')
      AND substr(date_text, 12, 2)::INT BETWEEN 0 AND 23
), ends AS (
    SELECT start_station AS station, hour, 1 AS dep, 0 AS arr FROM hours
    UNION ALL SELECT end_station, hour, 0, 1 FROM hours
)
SELECT station, hour, sum(dep)::BIGINT AS departures, sum(arr)::BIGINT AS arrivals, (sum(arr) - sum(dep))::BIGINT AS net_flow
FROM ends GROUP BY ALL
