SELECT facet, value, (row_number() OVER (PARTITION BY facet ORDER BY value))::INTEGER AS position
FROM (
    SELECT 'habitat' AS facet, location_type AS value FROM observation_archive
    UNION SELECT 'unit', admin_unit_code FROM observation_archive
    UNION SELECT 'season', season FROM observation_archive
    UNION SELECT 'species', common_name FROM observation_archive
)
WHERE value IS NOT NULL
