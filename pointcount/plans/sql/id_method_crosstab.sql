SELECT id_method,
       count(*) FILTER (location_type = 'Forest') AS forest,
       count(*) FILTER (location_type = 'Grassland') AS grassland
FROM observation_archive
WHERE id_method IS NOT NULL
GROUP BY ALL
