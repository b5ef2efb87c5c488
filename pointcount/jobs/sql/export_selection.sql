SELECT matches.*
FROM {{selected_observations}} matches
JOIN dashboard_selections USING (selection_id)
WHERE download
