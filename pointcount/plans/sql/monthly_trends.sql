SELECT location_type, month_name, month, count(*) AS observations
FROM observation_archive
GROUP BY ALL
