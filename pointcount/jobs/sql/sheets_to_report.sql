SELECT location_type,
       count(*) AS total_observations,
       count(DISTINCT scientific_name) AS unique_species,
       count(DISTINCT admin_unit_code) AS admin_units,
       round(avg(temperature), 1) AS avg_temp,
       round(avg(humidity), 1) AS avg_humidity
FROM {{build_clean_table}}
GROUP BY location_type
