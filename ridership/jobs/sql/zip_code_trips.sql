, z AS (SELECT nullif(regexp_replace(zip_code, '^\s+|\s+$', '', 'g'), '') AS zip FROM valid)
SELECT zip, count(*)::BIGINT AS trips, count(*) * 100.0::DOUBLE / (SELECT count(*) FROM valid) AS share_pct FROM z GROUP BY zip
