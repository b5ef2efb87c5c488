SELECT location_type, disturbance, count(*) AS observations
FROM observation_archive
WHERE disturbance IS NOT NULL
GROUP BY ALL
