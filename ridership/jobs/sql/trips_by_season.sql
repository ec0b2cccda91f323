SELECT s.season, count(t.season)::BIGINT AS trips
FROM (VALUES ('Primavera'), ('Verano'), ('Otoño'), ('Invierno')) AS s(season)
LEFT JOIN scoped t ON t.season = s.season
GROUP BY s.season
