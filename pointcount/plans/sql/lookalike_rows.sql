SELECT location_type, admin_unit_code,
       sum(copies)::BIGINT AS observations, sum(copies - 1)::BIGINT AS lookalike_rows
FROM (
    SELECT * EXCLUDE (admin_unit_sheet), count(*) AS copies FROM {{build_clean_table}} GROUP BY ALL
)
GROUP BY ALL
