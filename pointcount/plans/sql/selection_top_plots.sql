WITH plots AS (
    SELECT selection_id, plot_name, location_type, count(DISTINCT scientific_name) AS unique_species
    FROM {{selected_observations}}
    WHERE plot_name IS NOT NULL
    GROUP BY ALL
)
SELECT selection_id,
       (row_number() OVER (
           PARTITION BY selection_id ORDER BY unique_species DESC, plot_name, location_type
       ))::INTEGER AS position,
       plot_name, location_type, unique_species
FROM plots
QUALIFY position <= 20
