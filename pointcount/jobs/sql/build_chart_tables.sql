SELECT chart_number, chart_name, row_count, observations::BIGINT AS observations
FROM (
    SELECT 1, 'habitat_overview', count(*), coalesce(sum(observations), 0)
    FROM {{habitat_overview}}
    UNION ALL
    SELECT 2, 'top_species_panels', count(*), coalesce(sum(observations), 0)
    FROM {{top_species_panels}}
    UNION ALL
    SELECT 3, 'season_crosstab', count(*), coalesce(sum(forest + grassland), 0)
    FROM {{season_crosstab}}
    UNION ALL
    SELECT 4, 'unit_ranking', count(*), coalesce(sum(observations), 0)
    FROM {{unit_ranking}}
    UNION ALL
    SELECT 5, 'id_method_crosstab', count(*), coalesce(sum(forest + grassland), 0)
    FROM {{id_method_crosstab}}
    UNION ALL
    SELECT 6, 'temperature_crosstab', count(*), coalesce(sum(forest + grassland), 0)
    FROM {{temperature_crosstab}}
    UNION ALL
    SELECT 7, 'disturbance_crosstab', count(*), coalesce(sum(forest + grassland), 0)
    FROM {{disturbance_crosstab}}
    UNION ALL
    SELECT 8, 'watchlist_ranking', count(*), coalesce(sum(observations), 0)
    FROM {{watchlist_ranking}}
    UNION ALL
    SELECT 9, 'distance_crosstab', count(*), coalesce(sum(forest + grassland), 0)
    FROM {{distance_crosstab}}
    UNION ALL
    SELECT 10, 'observer_crosstab', count(*), coalesce(sum(forest + grassland), 0)
    FROM {{observer_crosstab}}
) saved(chart_number, chart_name, row_count, observations)
