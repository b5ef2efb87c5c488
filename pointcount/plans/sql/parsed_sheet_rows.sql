-- Each distinct sheet row with its number of copies and its date and times parsed.
WITH copies AS (SELECT *, count(*) AS copies FROM {{raw_sheet_rows}} GROUP BY ALL),
times AS (
    SELECT typed,
           CASE
               WHEN regexp_full_match(typed, '([01]?\d|2[0-3]):[0-5]?\d(:[0-5]?\d)?')
                   THEN try_strptime(typed, ['%H:%M:%S', '%H:%M'])
               WHEN regexp_full_match(typed, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d')
                   THEN try_strptime(typed, '%Y-%m-%d %H:%M:%S')
           END AS parsed
    FROM (SELECT start_time AS typed FROM copies UNION SELECT end_time FROM copies)
)
SELECT copies.*,
       CASE
           WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:\d\d)?')
               THEN try_strptime(date, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d'])
           WHEN regexp_full_match(date, '\d\d?/\d\d?/\d{4}') THEN try_strptime(date, '%m/%d/%Y')
       END AS parsed_date,
       s.parsed AS parsed_start,
       e.parsed AS parsed_end,
       60 * (hour(e.parsed) - hour(s.parsed)) + minute(e.parsed) - minute(s.parsed) AS elapsed
FROM copies
LEFT JOIN times s ON s.typed = start_time
LEFT JOIN times e ON e.typed = end_time
