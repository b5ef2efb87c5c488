SELECT position, season,
       count(*) FILTER (location_type = 'Forest') AS forest,
       count(*) FILTER (location_type = 'Grassland') AS grassland
FROM (VALUES (1, 'Spring'), (2, 'Summer'), (3, 'Fall'), (4, 'Winter')) seasons(position, season)
JOIN observation_archive USING (season)
GROUP BY ALL
