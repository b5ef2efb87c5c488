WITH summary AS (
    SELECT location_type, year,
           count(*) AS observations,
           count(DISTINCT scientific_name) AS unique_species,
           count(DISTINCT admin_unit_code) AS admin_units,
           count(DISTINCT plot_name) AS plots
    FROM {{merge_later_seasons}}
    GROUP BY ALL
),
touched AS (SELECT DISTINCT location_type, year FROM {{raw_sheet_rows}})
SELECT s.*, t.location_type IS NOT NULL AS refreshed
FROM summary s
LEFT JOIN touched t ON s.location_type = t.location_type AND s.year IS NOT DISTINCT FROM t.year
