SELECT selection_id, common_name, location_type, count(*) AS observations
FROM {{selected_observations}}
WHERE pif_watchlist_status AND common_name IS NOT NULL
GROUP BY ALL
