SELECT location_type, sex, count(*) AS observations
FROM observation_archive
GROUP BY ALL
