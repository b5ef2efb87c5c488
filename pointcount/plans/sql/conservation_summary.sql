SELECT location_type,
       count(*) FILTER (pif_watchlist_status) AS watchlist_obs,
       count(*) FILTER (regional_stewardship_status) AS stewardship_obs,
       count(*) AS total_obs
FROM observation_archive
GROUP BY ALL
