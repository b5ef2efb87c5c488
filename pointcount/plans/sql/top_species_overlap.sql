WITH ranks AS (
    SELECT location_type, common_name,
           (row_number() OVER (
               PARTITION BY location_type ORDER BY count(*) DESC, common_name
           ))::INTEGER AS place
    FROM observation_archive
    WHERE common_name IS NOT NULL
    GROUP BY 1, 2
    QUALIFY place <= 10
)
SELECT common_name, f.place AS forest_rank, g.place AS grassland_rank,
       CASE WHEN g.place IS NULL THEN 'forest_only'
            WHEN f.place IS NULL THEN 'grassland_only'
            ELSE 'both' END AS membership
FROM (SELECT * FROM ranks WHERE location_type = 'Forest') f
FULL JOIN (SELECT * FROM ranks WHERE location_type = 'Grassland') g USING (common_name)
