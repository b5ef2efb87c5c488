WITH kept AS (
    SELECT location_type, common_name, count(*) AS observations
    FROM observation_archive
    WHERE location_type IN ('Forest', 'Grassland') AND common_name IS NOT NULL
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY location_type ORDER BY count(*) DESC, common_name) <= 10
)
SELECT location_type,
       (row_number() OVER (PARTITION BY location_type ORDER BY observations, common_name))::INTEGER
           AS position,
       common_name, observations
FROM kept
