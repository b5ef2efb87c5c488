SELECT location_type, flyover_observed, count(*) AS observations
FROM observation_archive
GROUP BY ALL
