WITH noted AS (
    SELECT DISTINCT plot_name, location_type, year, visit, scientific_name
    FROM observation_archive
    WHERE plot_name IS NOT NULL AND year IS NOT NULL AND visit IS NOT NULL
),
visits AS (
    SELECT location_type, v.visit,
           count(DISTINCT scientific_name) FILTER (n.visit <= v.visit) AS so_far,
           count(DISTINCT scientific_name) FILTER (n.visit < v.visit) AS earlier
    FROM (SELECT DISTINCT plot_name, location_type, year, visit FROM noted) v
    JOIN noted n USING (plot_name, location_type, year)
    GROUP BY plot_name, location_type, year, v.visit
)
SELECT location_type, visit, count(*) AS plot_seasons,
       avg(so_far - earlier) AS mean_new_species, avg(so_far) AS mean_cumulative_species
FROM visits
GROUP BY ALL
