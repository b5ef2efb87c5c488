SELECT selection_id, admin_unit_code, admin_unit_name, location_type, count(*) AS observations
FROM {{selected_observations}}
WHERE admin_unit_name IS NOT NULL
GROUP BY ALL
