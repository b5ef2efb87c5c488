SELECT location_type,
       count(*) AS total_observations,
       count(DISTINCT scientific_name) AS unique_species,
       count(DISTINCT admin_unit_code) AS admin_units,
       count(DISTINCT observer) AS observers
FROM observation_archive
GROUP BY ALL
