-- Every record once for each saved selection that it falls in.
SELECT s.selection_id, o.*
FROM dashboard_selections s
JOIN observation_archive o
    ON (s.habitats IS NULL OR list_contains(s.habitats, o.location_type))
   AND (s.units IS NULL OR list_contains(s.units, o.admin_unit_code))
   AND (s.seasons IS NULL OR list_contains(s.seasons, o.season))
   AND (coalesce(len(s.species), 0) = 0 OR list_contains(s.species, o.common_name))
   AND (NOT s.watchlist_only OR o.pif_watchlist_status)
WHERE o.admin_unit_code IS NOT NULL AND o.season IS NOT NULL
