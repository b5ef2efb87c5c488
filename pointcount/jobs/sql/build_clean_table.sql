-- The cleaned rows of both habitats' sheets.
WITH trimmed AS (
    SELECT * EXCLUDE (
               sub_unit_code, site_name, observer, interval_length, id_method, distance, sex,
               common_name, scientific_name, aou_code, sky, wind, disturbance
           ),
           regexp_replace(
               COLUMNS([
                   'sub_unit_code', 'site_name', 'observer', 'interval_length', 'id_method',
                   'distance', 'sex', 'common_name', 'scientific_name', 'aou_code', 'sky', 'wind',
                   'disturbance'
               ]),
               '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'
           )
    FROM {{parsed_sheet_rows}}
)
SELECT admin_unit_code, sub_unit_code, site_name, plot_name, location_type, year,
       parsed_date AS date,
       strftime(parsed_start, '%H:%M:%S') AS start_time,
       strftime(parsed_end, '%H:%M:%S') AS end_time,
       observer, visit, interval_length, id_method,
       coalesce(distance, 'Not Recorded') AS distance,
       flyover_observed,
       coalesce(sex, 'Not Recorded') AS sex,
       common_name, scientific_name, acceptedtsn, taxon_code, aou_code, pif_watchlist_status,
       regional_stewardship_status, temperature, humidity, sky, wind, disturbance, previously_obs,
       initial_three_min_cnt, admin_unit_sheet, admin_unit_name,
       month(parsed_date)::INTEGER AS month,
       monthname(parsed_date) AS month_name,
       ['Winter', 'Spring', 'Summer', 'Fall'][month(parsed_date) % 12 // 3 + 1] AS season,
       CASE WHEN elapsed >= 0 THEN elapsed::INTEGER END AS observation_duration_min
FROM trimmed
LEFT JOIN admin_units USING (admin_unit_code)
