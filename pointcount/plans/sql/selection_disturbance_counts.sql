SELECT selection_id, coalesce(severity, 5) AS severity_position, disturbance, location_type,
       count(*) AS observations
FROM {{selected_observations}}
LEFT JOIN {{disturbance_levels}} USING (disturbance)
WHERE disturbance IS NOT NULL
GROUP BY ALL
