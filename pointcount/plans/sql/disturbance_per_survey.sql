WITH surveys AS (
    SELECT location_type, arg_max(disturbance, severity) AS disturbance,
           count(*) AS birds, count(DISTINCT scientific_name) AS species
    FROM {{survey_records}}
    LEFT JOIN {{disturbance_levels}} USING (disturbance)
    GROUP BY plot_name, location_type, day
    HAVING count(severity) > 0
),
levels AS (
    SELECT location_type, disturbance,
           count(*) AS surveys, avg(birds) AS mean_observations, avg(species) AS mean_species
    FROM surveys
    GROUP BY ALL
)
SELECT l.*, l.mean_observations / calm.mean_observations AS ratio_to_undisturbed
FROM levels l
LEFT JOIN levels calm
    ON calm.location_type = l.location_type AND calm.disturbance = 'No effect on count'
