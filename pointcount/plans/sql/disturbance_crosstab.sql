WITH counts AS (
    SELECT disturbance,
           count(*) FILTER (location_type = 'Forest') AS forest,
           count(*) FILTER (location_type = 'Grassland') AS grassland
    FROM observation_archive
    GROUP BY ALL
)
SELECT severity AS position, disturbance, forest, grassland
FROM {{disturbance_levels}}
LEFT JOIN counts USING (disturbance)
