SELECT coalesce(sum(copies) FILTER (location_type = 'Forest'), 0)::BIGINT AS forest_raw_rows,
       coalesce(sum(copies) FILTER (location_type = 'Grassland'), 0)::BIGINT AS grassland_raw_rows,
       coalesce(sum(copies), 0)::BIGINT AS combined_raw_rows,
       coalesce(sum(copies - 1), 0)::BIGINT AS duplicates_removed,
       count(*) AS final_rows,
       count(*) FILTER (temperature NOT BETWEEN -20 AND 120) AS temp_out_of_range,
       count(*) FILTER (humidity NOT BETWEEN 0 AND 100) AS humidity_out_of_range
FROM {{parsed_sheet_rows}}
