SELECT (row_number() OVER (ORDER BY count(*), admin_unit_code, location_type))::INTEGER AS position,
       admin_unit_code, location_type, count(*) AS observations,
       admin_unit_code || ' (' || left(location_type, 1) || ')' AS label
FROM observation_archive
WHERE admin_unit_code IS NOT NULL
GROUP BY admin_unit_code, location_type
