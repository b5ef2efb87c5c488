SELECT subject, name,
       if(count(DISTINCT location_type) = 2, 'both', lower(min(location_type)) || '_only')
           AS coverage
FROM (
    SELECT location_type, 'unit' AS subject, admin_unit_code AS name FROM observation_archive
    UNION ALL
    SELECT location_type, 'observer', observer FROM observation_archive
)
WHERE location_type IN ('Forest', 'Grassland') AND name IS NOT NULL
GROUP BY subject, name
