WITH units AS (
    SELECT common_name, location_type, admin_unit_code,
           count(*) AS observations, count(DISTINCT plot_name) AS plots
    FROM observation_archive
    WHERE pif_watchlist_status AND common_name IS NOT NULL AND admin_unit_code IS NOT NULL
    GROUP BY ALL
)
SELECT common_name, location_type,
       (row_number() OVER (population ORDER BY observations DESC, admin_unit_code))::INTEGER
           AS position,
       admin_unit_code, observations, plots,
       100 * observations::DOUBLE / sum(observations) OVER population AS share_pct
FROM units
WINDOW population AS (PARTITION BY common_name, location_type)
QUALIFY position <= 2
