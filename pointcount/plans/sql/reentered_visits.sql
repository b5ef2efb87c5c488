SELECT location_type, plot_name, year, visit,
       count(*) FILTER (is_stored) AS stored_rows, count(*) FILTER (NOT is_stored) AS incoming_rows
FROM (
    SELECT *, true AS is_stored FROM observation_archive
    UNION ALL BY NAME
    SELECT *, false AS is_stored FROM {{build_clean_table}}
)
WHERE plot_name IS NOT NULL AND year IS NOT NULL AND visit IS NOT NULL
GROUP BY ALL
HAVING stored_rows > 0 AND incoming_rows > 0
