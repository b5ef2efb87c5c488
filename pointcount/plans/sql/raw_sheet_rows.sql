-- Both habitats' sheet rows under one layout, repeats included.
SELECT * REPLACE (
    CASE WHEN NOT isnan(temperature) THEN temperature END AS temperature,
    CASE WHEN NOT isnan(humidity) THEN humidity END AS humidity
)
FROM (
    SELECT * EXCLUDE (location_type, npstaxoncode),
           'Forest' AS location_type, npstaxoncode AS taxon_code
    FROM forest_sheets
    UNION ALL BY NAME
    SELECT * EXCLUDE (location_type, taxoncode),
           'Grassland' AS location_type, taxoncode AS taxon_code
    FROM grassland_sheets
)
