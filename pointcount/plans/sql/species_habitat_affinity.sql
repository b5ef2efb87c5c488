WITH records AS (SELECT * FROM {{survey_records}} WHERE location_type IN ('Forest', 'Grassland')),
effort AS (SELECT location_type, count(DISTINCT (plot_name, day)) AS n FROM records GROUP BY 1),
noted AS (
    SELECT scientific_name,
           count(DISTINCT (plot_name, day)) FILTER (location_type = 'Forest') AS forest_surveys,
           count(DISTINCT (plot_name, day)) FILTER (location_type = 'Grassland')
               AS grassland_surveys
    FROM records
    WHERE scientific_name IS NOT NULL
    GROUP BY 1
),
rates AS (
    SELECT *,
           coalesce(forest_surveys / (SELECT n FROM effort WHERE location_type = 'Forest'), 0)
               AS forest_rate,
           coalesce(grassland_surveys / (SELECT n FROM effort WHERE location_type = 'Grassland'), 0)
               AS grassland_rate
    FROM noted
)
SELECT *, forest_rate / (forest_rate + grassland_rate) AS forest_affinity
FROM rates
