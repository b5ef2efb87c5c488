SELECT date::DATE AS day, location_type, count(*) AS observations
FROM observation_archive
WHERE date IS NOT NULL
GROUP BY ALL
