WITH dashboard_selections AS (
    SELECT 0 AS selection_id, NULL::VARCHAR[] AS habitats, NULL::VARCHAR[] AS units,
           ['Spring', 'Summer'] AS seasons, NULL::VARCHAR[] AS species, false AS watchlist_only
), panels AS (
    SELECT 'selection_kpis' AS panel, * FROM {{selection_kpis}}
    UNION ALL BY NAME SELECT 'selection_top_species' AS panel, * FROM {{selection_top_species}}
    UNION ALL BY NAME SELECT 'selection_sex_counts' AS panel, * FROM {{selection_sex_counts}}
    UNION ALL BY NAME SELECT 'selection_id_method_counts' AS panel, * FROM {{selection_id_method_counts}}
    UNION ALL BY NAME SELECT 'selection_season_counts' AS panel, * FROM {{selection_season_counts}}
    UNION ALL BY NAME SELECT 'selection_monthly_counts' AS panel, * FROM {{selection_monthly_counts}}
    UNION ALL BY NAME SELECT 'selection_daily_volume' AS panel, * FROM {{selection_daily_volume}}
    UNION ALL BY NAME SELECT 'selection_unit_counts' AS panel, * FROM {{selection_unit_counts}}
    UNION ALL BY NAME SELECT 'selection_top_plots' AS panel, * FROM {{selection_top_plots}}
    UNION ALL BY NAME SELECT 'selection_disturbance_counts' AS panel, * FROM {{selection_disturbance_counts}}
    UNION ALL BY NAME SELECT 'selection_watchlist_counts' AS panel, * FROM {{selection_watchlist_counts}}
    UNION ALL BY NAME SELECT 'selection_conservation_rates' AS panel, * FROM {{selection_conservation_rates}}
    UNION ALL BY NAME
    SELECT panel, location_type, floor(reading / width) * width AS bin_lo,
           floor(reading / width) * width + width AS bin_hi, count(*) AS observations
    FROM {{selected_observations}},
         (VALUES ('selection_temperature_histogram', temperature, 0.5::DOUBLE),
                 ('selection_humidity_histogram', humidity, 2)) readings (panel, reading, width)
    WHERE isfinite(reading)
    GROUP BY ALL
)
SELECT panel, location_type,
       coalesce(common_name, sex, id_method, season, month::VARCHAR, day::VARCHAR,
                admin_unit_code, plot_name, disturbance) AS label,
       admin_unit_name, bin_lo, bin_hi,
       coalesce(position, season_position, severity_position) AS position, measure, value
FROM panels,
     (VALUES ('observations', observations::DOUBLE), ('unique_species', unique_species),
             ('admin_units', admin_units), ('watchlist_species', watchlist_species),
             ('watchlist_pct', watchlist_pct), ('stewardship_pct', stewardship_pct)) figures (measure, value)
WHERE value IS NOT NULL OR (panel = 'selection_conservation_rates' AND measure LIKE '%pct')
