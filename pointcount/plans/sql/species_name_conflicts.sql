WITH pairs AS (
    SELECT common_name, scientific_name, count(*) AS observations
    FROM observation_archive
    WHERE common_name IS NOT NULL AND scientific_name IS NOT NULL
    GROUP BY ALL
)
SELECT common_name, scientific_name, observations, scientific_names, common_names
FROM pairs
JOIN (SELECT common_name, count(*) AS scientific_names FROM pairs GROUP BY 1) USING (common_name)
JOIN (SELECT scientific_name, count(*) AS common_names FROM pairs GROUP BY 1)
    USING (scientific_name)
WHERE greatest(scientific_names, common_names) > 1
