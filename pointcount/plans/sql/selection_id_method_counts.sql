SELECT selection_id, location_type, id_method, count(*) AS observations
FROM {{selected_observations}}
WHERE id_method IS NOT NULL
GROUP BY ALL
