WITH ranked AS (
    SELECT location_type, admin_unit_code, count(*) AS n,
           row_number() OVER (PARTITION BY location_type ORDER BY count(*) DESC, admin_unit_code)
               AS place
    FROM observation_archive
    WHERE admin_unit_code IS NOT NULL
    GROUP BY 1, 2
    QUALIFY place <= 2
)
SELECT location_type,
       max(admin_unit_code) FILTER (place = 1) AS first_unit,
       max(admin_unit_code) FILTER (place = 2) AS second_unit,
       coalesce(sum(n), 0)::BIGINT AS top_observations,
       total AS total_observations,
       100 * coalesce(sum(n), 0)::DOUBLE / total AS share_pct
FROM (SELECT location_type, count(*) AS total FROM observation_archive GROUP BY 1)
LEFT JOIN ranked USING (location_type)
GROUP BY location_type, total
