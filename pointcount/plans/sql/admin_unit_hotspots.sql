SELECT admin_unit_code, admin_unit_name, location_type,
       count(*) AS observations, count(DISTINCT scientific_name) AS species_count
FROM observation_archive
GROUP BY ALL
