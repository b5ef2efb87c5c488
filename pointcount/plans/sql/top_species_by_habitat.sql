SELECT location_type, common_name, count(*) AS observations
FROM observation_archive
GROUP BY 1, 2
QUALIFY row_number() OVER (
    PARTITION BY location_type ORDER BY count(*) DESC, common_name NULLS FIRST
) <= 10
