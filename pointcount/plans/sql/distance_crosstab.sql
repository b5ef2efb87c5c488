WITH counts AS (
    SELECT distance,
           count(*) FILTER (location_type = 'Forest') AS forest,
           count(*) FILTER (location_type = 'Grassland') AS grassland
    FROM observation_archive
    GROUP BY ALL
)
SELECT position, distance, forest, grassland
FROM (VALUES (1, '<= 50 Meters'), (2, '50 - 100 Meters'), (3, 'Not Recorded')) b(position, distance)
LEFT JOIN counts USING (distance)
