SELECT location_type, admin_unit_sheet, admin_unit_code, problem, count(*) AS raw_rows
FROM (
    SELECT *,
           CASE
               WHEN admin_unit_code IS NULL THEN 'missing'
               WHEN admin_unit_code NOT IN (SELECT admin_unit_code FROM admin_units) THEN 'unlisted'
               WHEN admin_unit_code <> admin_unit_sheet THEN 'other_sheet'
           END AS problem
    FROM {{raw_sheet_rows}}
)
WHERE problem IS NOT NULL
GROUP BY ALL
