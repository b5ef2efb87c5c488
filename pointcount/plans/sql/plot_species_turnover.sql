WITH lists AS (
    SELECT plot_name, location_type, year, list(DISTINCT scientific_name) AS species
    FROM observation_archive
    WHERE plot_name IS NOT NULL AND year IS NOT NULL AND scientific_name IS NOT NULL
    GROUP BY ALL
),
steps AS (
    SELECT *, lag(year) OVER history AS previous_year, lag(species) OVER history AS earlier
    FROM lists
    WINDOW history AS (PARTITION BY plot_name, location_type ORDER BY year)
)
SELECT plot_name, location_type, year, previous_year,
       len(list_intersect(species, earlier)) AS kept,
       len(species) - kept AS gained,
       len(earlier) - kept AS lost
FROM steps
WHERE previous_year IS NOT NULL
