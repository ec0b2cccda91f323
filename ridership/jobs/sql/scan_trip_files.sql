SELECT source_file, line_no, line FROM trip_lines
WHERE source_file LIKE '%.json' AND source_file NOT LIKE '%/%'
