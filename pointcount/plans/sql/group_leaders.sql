WITH entries AS (
    SELECT location_type, 'unit' AS subject, admin_unit_code AS leader, scientific_name
    FROM observation_archive
    UNION ALL
    SELECT location_type, 'observer', observer, scientific_name FROM observation_archive
    UNION ALL
    SELECT location_type, 'watchlist_species', common_name, scientific_name
    FROM observation_archive WHERE pif_watchlist_status
),
scores AS (
    SELECT location_type, subject, 'observations' AS metric, leader, count(*) AS value
    FROM entries GROUP BY ALL
    UNION ALL
    SELECT location_type, subject, 'unique_species', leader, count(DISTINCT scientific_name)
    FROM entries WHERE subject <> 'watchlist_species' GROUP BY ALL
)
SELECT *
FROM scores
WHERE leader IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY location_type, subject, metric ORDER BY value DESC, leader
) = 1
