SELECT location_type, admin_unit_sheet,
       sum(copies)::BIGINT AS raw_rows,
       sum(if(date IS NOT NULL AND parsed_date IS NULL, copies, 0))::BIGINT AS bad_dates,
       sum(if(start_time IS NOT NULL AND parsed_start IS NULL, copies, 0))::BIGINT
           AS bad_start_times,
       sum(if(end_time IS NOT NULL AND parsed_end IS NULL, copies, 0))::BIGINT AS bad_end_times,
       sum(if(year(parsed_date) <> year, copies, 0))::BIGINT AS year_mismatches,
       sum(if(elapsed < 0, copies, 0))::BIGINT AS negative_durations
FROM {{parsed_sheet_rows}}
GROUP BY ALL
