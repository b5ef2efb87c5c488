SELECT (row_number() OVER (ORDER BY count(*), common_name, location_type))::INTEGER AS position,
       common_name, location_type, count(*) AS observations,
       common_name || ' (' || left(location_type, 1) || ')' AS label
FROM observation_archive
WHERE pif_watchlist_status AND common_name IS NOT NULL
GROUP BY common_name, location_type
