SELECT location_type, year, season, count(*) AS observations
FROM observation_archive
GROUP BY ALL
