SELECT selection_id, location_type, sex, count(*) AS observations
FROM {{selected_observations}}
GROUP BY ALL
