-- The records that belong to a survey: one plot and habitat on one day.
SELECT *, date::DATE AS day
FROM observation_archive
WHERE plot_name IS NOT NULL AND date IS NOT NULL
