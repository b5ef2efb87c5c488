SELECT selection_id, location_type,
       100 * avg(pif_watchlist_status::INTEGER) AS watchlist_pct,
       100 * avg(regional_stewardship_status::INTEGER) AS stewardship_pct
FROM {{selected_observations}}
GROUP BY ALL
