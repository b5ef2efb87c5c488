SELECT observer,
       count(*) FILTER (location_type = 'Forest') AS forest,
       count(*) FILTER (location_type = 'Grassland') AS grassland
FROM observation_archive
WHERE observer IS NOT NULL
GROUP BY ALL
