SELECT admin_unit_code, location_type,
       count(*) AS observations,
       count(DISTINCT scientific_name) AS unique_species,
       count(DISTINCT plot_name) AS plots,
       count(DISTINCT common_name) FILTER (pif_watchlist_status) AS watchlist_species
FROM observation_archive
GROUP BY ALL
