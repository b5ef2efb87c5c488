SELECT result_name, row_count, observations::BIGINT AS observations
FROM (
    SELECT 'diversity_by_habitat', count(*), coalesce(sum(total_observations), 0)
    FROM {{diversity_by_habitat}}
    UNION ALL
    SELECT 'top_species_by_habitat', count(*), coalesce(sum(observations), 0)
    FROM {{top_species_by_habitat}}
    UNION ALL
    SELECT 'admin_unit_hotspots', count(*), coalesce(sum(observations), 0)
    FROM {{admin_unit_hotspots}}
    UNION ALL
    SELECT 'seasonal_trends', count(*), coalesce(sum(observations), 0)
    FROM {{seasonal_trends}}
    UNION ALL
    SELECT 'monthly_trends', count(*), coalesce(sum(observations), 0)
    FROM {{monthly_trends}}
    UNION ALL
    SELECT 'id_method_patterns', count(*), coalesce(sum(observations), 0)
    FROM {{id_method_patterns}}
    UNION ALL
    SELECT 'sex_ratio', count(*), coalesce(sum(observations), 0)
    FROM {{sex_ratio}}
    UNION ALL
    SELECT 'env_conditions_summary', count(*), NULL
    FROM {{env_conditions_summary}}
    UNION ALL
    SELECT 'disturbance_effect', count(*), coalesce(sum(observations), 0)
    FROM {{disturbance_effect}}
    UNION ALL
    SELECT 'distance_distribution', count(*), coalesce(sum(observations), 0)
    FROM {{distance_distribution}}
    UNION ALL
    SELECT 'flyover_frequency', count(*), coalesce(sum(observations), 0)
    FROM {{flyover_frequency}}
    UNION ALL
    SELECT 'observer_activity', count(*), coalesce(sum(observations), 0)
    FROM {{observer_activity}}
    UNION ALL
    SELECT 'watchlist_species', count(*), coalesce(sum(observations), 0)
    FROM {{watchlist_species}}
    UNION ALL
    SELECT 'conservation_summary', count(*), coalesce(sum(total_obs), 0)
    FROM {{conservation_summary}}
    UNION ALL
    SELECT 'visit_patterns', count(*), coalesce(sum(observations), 0)
    FROM {{visit_patterns}}
    UNION ALL
    SELECT 'plot_level_diversity', count(*), coalesce(sum(observations), 0)
    FROM {{plot_level_diversity}}
) saved(result_name, row_count, observations)
