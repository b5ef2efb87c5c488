SELECT edge::INTEGER AS bin_lo, (edge + 3)::INTEGER AS bin_hi,
       count(*) FILTER (location_type = 'Forest') AS forest,
       count(*) FILTER (location_type = 'Grassland') AS grassland
FROM generate_series(10, 34, 3) edges(edge)
JOIN observation_archive ON temperature > edge AND temperature <= edge + 3
GROUP BY ALL
