SELECT selection_id,
       count(location_type) AS observations,
       count(DISTINCT scientific_name) AS unique_species,
       count(DISTINCT admin_unit_code) AS admin_units,
       count(DISTINCT common_name) FILTER (pif_watchlist_status) AS watchlist_species
FROM dashboard_selections
LEFT JOIN {{selected_observations}} USING (selection_id)
GROUP BY ALL
