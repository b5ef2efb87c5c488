SELECT observer, location_type,
       count(*) AS observations, count(DISTINCT scientific_name) AS species_seen
FROM observation_archive
GROUP BY ALL
ORDER BY observations DESC, observer NULLS FIRST, location_type
LIMIT 15
