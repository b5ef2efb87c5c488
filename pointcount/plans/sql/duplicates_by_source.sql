SELECT location_type,
       coalesce(sum(copies), 0)::BIGINT AS raw_rows,
       coalesce(sum(copies - 1), 0)::BIGINT AS duplicates_removed,
       count(copies) AS final_rows
FROM (VALUES ('Forest'), ('Grassland')) habitats(location_type)
LEFT JOIN {{parsed_sheet_rows}} USING (location_type)
GROUP BY location_type
