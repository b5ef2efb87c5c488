SELECT location_type,
       round(avg(temperature) FILTER (NOT isnan(temperature)), 1) AS avg_temp,
       round(avg(humidity) FILTER (NOT isnan(humidity)), 1) AS avg_humidity,
       round(min(temperature) FILTER (NOT isnan(temperature)), 1) AS min_temp,
       round(max(temperature) FILTER (NOT isnan(temperature)), 1) AS max_temp
FROM observation_archive
GROUP BY ALL
