SELECT plot_name, location_type, day,
       count(*) AS observations,
       count(DISTINCT scientific_name) AS unique_species,
       count(DISTINCT observer) AS observers,
       count(*) FILTER (pif_watchlist_status) AS watchlist_obs,
       avg(temperature) FILTER (temperature BETWEEN -20 AND 120) AS avg_temp,
       avg(humidity) FILTER (humidity BETWEEN 0 AND 100) AS avg_humidity,
       max(observation_duration_min) AS duration_min
FROM {{survey_records}}
GROUP BY ALL
