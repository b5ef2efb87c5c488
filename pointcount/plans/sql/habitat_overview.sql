SELECT location_type, count(*) AS observations, count(DISTINCT scientific_name) AS unique_species
FROM observation_archive
GROUP BY ALL
