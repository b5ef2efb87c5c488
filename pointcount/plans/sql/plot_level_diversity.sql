SELECT plot_name, location_type,
       count(*) AS observations, count(DISTINCT scientific_name) AS unique_species
FROM observation_archive
GROUP BY ALL
ORDER BY unique_species DESC, plot_name NULLS FIRST, location_type
LIMIT 15
