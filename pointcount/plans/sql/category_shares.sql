WITH counts AS (
    SELECT attribute, category,
           count(*) FILTER (location_type = 'Forest') AS forest,
           count(*) FILTER (location_type = 'Grassland') AS grassland
    FROM (
        SELECT location_type, 'id_method' AS attribute, id_method AS category
        FROM observation_archive
        UNION ALL
        SELECT location_type, 'disturbance', disturbance FROM observation_archive
    )
    WHERE location_type IN ('Forest', 'Grassland')
    GROUP BY ALL
),
shares AS (
    SELECT attribute, category,
           100 * forest::DOUBLE / nullif(sum(forest) OVER whole, 0) AS forest_pct,
           100 * grassland::DOUBLE / nullif(sum(grassland) OVER whole, 0) AS grassland_pct
    FROM counts
    WINDOW whole AS (PARTITION BY attribute)
)
SELECT *, grassland_pct / nullif(forest_pct, 0) AS grassland_to_forest
FROM shares
