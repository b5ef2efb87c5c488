SELECT location_type, id_method, count(*) AS observations
FROM observation_archive
WHERE id_method IS NOT NULL
GROUP BY ALL
