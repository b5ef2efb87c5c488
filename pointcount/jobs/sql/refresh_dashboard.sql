SELECT selection_id, panel, row_count, observations::BIGINT AS observations
FROM (
    SELECT selection_id, 'selection_kpis', count(p.selection_id),
           coalesce(sum(observations), 0)
    FROM dashboard_selections LEFT JOIN {{selection_kpis}} p USING (selection_id)
    GROUP BY 1
    UNION ALL
    SELECT selection_id, 'selection_top_species', count(p.selection_id),
           coalesce(sum(observations), 0)
    FROM dashboard_selections LEFT JOIN {{selection_top_species}} p USING (selection_id)
    GROUP BY 1
    UNION ALL
    SELECT selection_id, 'selection_sex_counts', count(p.selection_id),
           coalesce(sum(observations), 0)
    FROM dashboard_selections LEFT JOIN {{selection_sex_counts}} p USING (selection_id)
    GROUP BY 1
    UNION ALL
    SELECT selection_id, 'selection_id_method_counts', count(p.selection_id),
           coalesce(sum(observations), 0)
    FROM dashboard_selections LEFT JOIN {{selection_id_method_counts}} p USING (selection_id)
    GROUP BY 1
    UNION ALL
    SELECT selection_id, 'selection_season_counts', count(p.selection_id),
           coalesce(sum(observations), 0)
    FROM dashboard_selections LEFT JOIN {{selection_season_counts}} p USING (selection_id)
    GROUP BY 1
    UNION ALL
    SELECT selection_id, 'selection_monthly_counts', count(p.selection_id),
           coalesce(sum(observations), 0)
    FROM dashboard_selections LEFT JOIN {{selection_monthly_counts}} p USING (selection_id)
    GROUP BY 1
    UNION ALL
    SELECT selection_id, 'selection_daily_volume', count(p.selection_id),
           coalesce(sum(observations), 0)
    FROM dashboard_selections LEFT JOIN {{selection_daily_volume}} p USING (selection_id)
    GROUP BY 1
    UNION ALL
    SELECT selection_id, 'selection_unit_counts', count(p.selection_id),
           coalesce(sum(observations), 0)
    FROM dashboard_selections LEFT JOIN {{selection_unit_counts}} p USING (selection_id)
    GROUP BY 1
    UNION ALL
    SELECT selection_id, 'selection_top_plots', count(p.selection_id),
           NULL
    FROM dashboard_selections LEFT JOIN {{selection_top_plots}} p USING (selection_id)
    GROUP BY 1
    UNION ALL
    SELECT selection_id, 'selection_temperature_histogram', count(p.selection_id),
           coalesce(sum(observations), 0)
    FROM dashboard_selections LEFT JOIN {{selection_temperature_histogram}} p USING (selection_id)
    GROUP BY 1
    UNION ALL
    SELECT selection_id, 'selection_humidity_histogram', count(p.selection_id),
           coalesce(sum(observations), 0)
    FROM dashboard_selections LEFT JOIN {{selection_humidity_histogram}} p USING (selection_id)
    GROUP BY 1
    UNION ALL
    SELECT selection_id, 'selection_disturbance_counts', count(p.selection_id),
           coalesce(sum(observations), 0)
    FROM dashboard_selections LEFT JOIN {{selection_disturbance_counts}} p USING (selection_id)
    GROUP BY 1
    UNION ALL
    SELECT selection_id, 'selection_watchlist_counts', count(p.selection_id),
           coalesce(sum(observations), 0)
    FROM dashboard_selections LEFT JOIN {{selection_watchlist_counts}} p USING (selection_id)
    GROUP BY 1
    UNION ALL
    SELECT selection_id, 'selection_conservation_rates', count(p.selection_id),
           NULL
    FROM dashboard_selections LEFT JOIN {{selection_conservation_rates}} p USING (selection_id)
    GROUP BY 1
) saved(selection_id, panel, row_count, observations)
