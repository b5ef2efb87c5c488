SELECT location_type, distance, count(*) AS observations
FROM observation_archive
GROUP BY ALL
