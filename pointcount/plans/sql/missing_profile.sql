WITH missing AS (
    SELECT count(*) AS total_rows, count(*) - count(COLUMNS(*))
    FROM (SELECT DISTINCT * FROM {{raw_sheet_rows}})
)
SELECT column_name, missing_rows, total_rows
FROM (UNPIVOT missing ON COLUMNS(* EXCLUDE (total_rows)) INTO NAME column_name VALUE missing_rows)
