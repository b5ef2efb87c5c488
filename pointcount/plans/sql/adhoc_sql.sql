SELECT location_type, interval_length,
       count(*) AS observations,
       count(DISTINCT scientific_name) AS unique_species,
       count(*) FILTER (initial_three_min_cnt) AS early_obs,
       avg(observation_duration_min) AS avg_duration_min
FROM observation_archive
WHERE NOT coalesce(flyover_observed, false)
GROUP BY ALL
