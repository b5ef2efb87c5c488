SELECT selection_id, month, location_type, count(*) AS observations
FROM {{selected_observations}}
WHERE month IS NOT NULL
GROUP BY ALL
