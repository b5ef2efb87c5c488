SELECT min(date) AS first_date, max(date) AS last_date, count(*) - count(date) AS undated_rows
FROM observation_archive
