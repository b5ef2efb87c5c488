WITH kept AS (SELECT DISTINCT * FROM {{raw_sheet_rows}})
SELECT location_type, admin_unit_sheet, plot_name, date, measure, value, count(*) AS observations
FROM (
    SELECT *, 'temperature' AS measure, temperature AS value
    FROM kept WHERE temperature NOT BETWEEN -20 AND 120
    UNION ALL
    SELECT *, 'humidity', humidity FROM kept WHERE humidity NOT BETWEEN 0 AND 100
)
GROUP BY ALL
