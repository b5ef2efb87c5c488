SELECT selection_id, date::DATE AS day, count(*) AS observations
FROM {{selected_observations}}
WHERE date IS NOT NULL
GROUP BY ALL
