SELECT selection_id,
       coalesce(list_position(['Spring', 'Summer', 'Fall', 'Winter'], season), 5)
           AS season_position,
       season, location_type, count(*) AS observations
FROM {{selected_observations}}
GROUP BY ALL
