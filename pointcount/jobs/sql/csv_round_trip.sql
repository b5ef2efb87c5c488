-- The archive without the differences that an empty CSV field cannot show.
SELECT * REPLACE (
    nullif(admin_unit_code, '') AS admin_unit_code,
    nullif(sub_unit_code, '') AS sub_unit_code,
    nullif(site_name, '') AS site_name,
    nullif(plot_name, '') AS plot_name,
    nullif(location_type, '') AS location_type,
    nullif(start_time, '') AS start_time,
    nullif(end_time, '') AS end_time,
    nullif(observer, '') AS observer,
    nullif(interval_length, '') AS interval_length,
    nullif(id_method, '') AS id_method,
    nullif(distance, '') AS distance,
    nullif(sex, '') AS sex,
    nullif(common_name, '') AS common_name,
    nullif(scientific_name, '') AS scientific_name,
    nullif(aou_code, '') AS aou_code,
    CASE WHEN NOT isnan(temperature) THEN temperature END AS temperature,
    CASE WHEN NOT isnan(humidity) THEN humidity END AS humidity,
    nullif(sky, '') AS sky,
    nullif(wind, '') AS wind,
    nullif(disturbance, '') AS disturbance,
    nullif(admin_unit_sheet, '') AS admin_unit_sheet,
    nullif(admin_unit_name, '') AS admin_unit_name,
    nullif(month_name, '') AS month_name,
    nullif(season, '') AS season
)
FROM observation_archive
