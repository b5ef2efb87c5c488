SELECT plot_name, common_name,
       min(date) AS first_date,
       first(observer ORDER BY date, observer NULLS LAST) AS first_observer,
       max(date) AS last_date,
       count(*) AS observations
FROM observation_archive
WHERE pif_watchlist_status
  AND plot_name IS NOT NULL AND common_name IS NOT NULL AND date IS NOT NULL
GROUP BY ALL
