, hours AS (
    SELECT weekday, substr(date_text, 12, 2)::INT AS hour FROM valid
    WHERE substr(date_text, 11, 1) = 'T' AND regexp_full_match(substr(date_text, 12, 2), '[0-9]{2}')
      AND substr(date_text, 12, 2)::INT BETWEEN 0 AND 23
), cells AS (
    SELECT w.range::INT AS weekday, h.range::INT AS hour FROM range(0, 7) w, range(0, 24) h
), counts AS (
    SELECT c.weekday, c.hour, count(x.hour)::BIGINT AS trips
    FROM cells c LEFT JOIN hours x ON x.weekday = c.weekday AND x.hour = c.hour GROUP BY ALL
)
SELECT weekday, hour, trips, CASE WHEN sum(trips) OVER () > 0 THEN trips * 100.0::DOUBLE / sum(trips) OVER () END AS share_pct
FROM counts
