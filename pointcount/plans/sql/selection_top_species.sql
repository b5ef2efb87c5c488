WITH kept AS (
    SELECT selection_id, common_name, count(*) AS observations
    FROM {{selected_observations}}
    WHERE common_name IS NOT NULL
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY selection_id ORDER BY count(*) DESC, common_name) <= 15
)
SELECT selection_id,
       (row_number() OVER (PARTITION BY selection_id ORDER BY observations, common_name))::INTEGER
           AS position,
       common_name, observations
FROM kept
