SELECT location_type, common_name, scientific_name, count(*) AS observations
FROM observation_archive
WHERE pif_watchlist_status
GROUP BY ALL
