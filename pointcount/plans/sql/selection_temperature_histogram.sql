SELECT selection_id, location_type,
       floor(temperature) AS bin_lo, floor(temperature) + 1 AS bin_hi, count(*) AS observations
FROM {{selected_observations}}
WHERE isfinite(temperature)
GROUP BY ALL
