WITH votes AS (
    SELECT *,
           count(*) OVER (PARTITION BY scientific_name, year, common_name) AS votes_1,
           count(*) OVER (PARTITION BY scientific_name, year, aou_code) AS votes_2,
           count(*) OVER (PARTITION BY scientific_name, year, acceptedtsn) AS votes_3,
           count(*) OVER (PARTITION BY scientific_name, year, taxon_code) AS votes_4,
           count(*) OVER (PARTITION BY scientific_name, year, pif_watchlist_status) AS votes_5,
           count(*) OVER (PARTITION BY scientific_name, year, regional_stewardship_status) AS votes_6
    FROM observation_archive
    WHERE scientific_name IS NOT NULL
), species AS (
    SELECT scientific_name,
           any_value(common_name
               ORDER BY year DESC NULLS LAST, votes_1 DESC, common_name DESC) AS common_name,
           any_value(aou_code
               ORDER BY year DESC NULLS LAST, votes_2 DESC, aou_code DESC) AS aou_code,
           any_value(acceptedtsn
               ORDER BY year DESC NULLS LAST, votes_3 DESC, acceptedtsn DESC) AS acceptedtsn,
           any_value(taxon_code
               ORDER BY year DESC NULLS LAST, votes_4 DESC, taxon_code DESC) AS taxon_code,
           any_value(pif_watchlist_status
               ORDER BY year DESC NULLS LAST, votes_5 DESC, pif_watchlist_status DESC) AS pif_watchlist_status,
           any_value(regional_stewardship_status
               ORDER BY year DESC NULLS LAST, votes_6 DESC, regional_stewardship_status DESC) AS regional_stewardship_status,
           min(year) AS first_year, max(year) AS last_year, count(*) AS observations
    FROM votes
    GROUP BY scientific_name
)
SELECT *, (SELECT count(*) FROM observation_archive o
           WHERE o.scientific_name = s.scientific_name AND o.common_name != s.common_name) AS other_name_obs
FROM species s
