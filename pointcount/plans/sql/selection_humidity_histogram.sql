SELECT selection_id, location_type,
       5 * floor(humidity / 5) AS bin_lo, 5 * floor(humidity / 5) + 5 AS bin_hi,
       count(*) AS observations
FROM {{selected_observations}}
WHERE isfinite(humidity)
GROUP BY ALL
