WITH lists AS (
    SELECT admin_unit_code,
           count(DISTINCT scientific_name) FILTER (location_type = 'Forest') AS forest_species,
           count(DISTINCT scientific_name) FILTER (location_type = 'Grassland')
               AS grassland_species,
           count(DISTINCT scientific_name) AS all_species
    FROM observation_archive
    WHERE location_type IN ('Forest', 'Grassland') AND admin_unit_code IS NOT NULL
    GROUP BY ALL
)
SELECT admin_unit_code, forest_species, grassland_species,
       forest_species + grassland_species - all_species AS shared_species,
       shared_species / all_species AS similarity
FROM lists
WHERE least(forest_species, grassland_species) > 0
