WITH records AS (SELECT *, year(day) AS calendar_year FROM {{survey_records}}),
effort AS (
    SELECT location_type, calendar_year, count(DISTINCT (plot_name, day)) AS surveys
    FROM records GROUP BY ALL
),
noted AS (
    SELECT location_type, calendar_year, scientific_name, count(DISTINCT (plot_name, day)) AS n
    FROM records WHERE scientific_name IS NOT NULL GROUP BY ALL
),
rates AS (
    SELECT location_type, scientific_name, calendar_year, coalesce(n, 0) / surveys AS rate
    FROM (SELECT DISTINCT location_type, scientific_name FROM noted)
    JOIN effort USING (location_type)
    LEFT JOIN noted USING (location_type, scientific_name, calendar_year)
)
SELECT location_type, scientific_name,
       count(*) AS years_surveyed,
       count(*) FILTER (rate > 0) AS years_noted,
       avg(rate) AS mean_rate,
       CASE WHEN count(*) > 1 THEN round(regr_slope(rate, calendar_year), 12) END AS slope_per_year
FROM rates
GROUP BY location_type, scientific_name
