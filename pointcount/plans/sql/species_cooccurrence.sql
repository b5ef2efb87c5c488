WITH noted AS (
    SELECT DISTINCT location_type, plot_name, day, scientific_name AS species FROM {{survey_records}}
), effort AS (
    SELECT location_type, count(DISTINCT (plot_name, day)) AS surveys FROM noted GROUP BY ALL
), singles AS (
    SELECT location_type, species, count(*) AS n FROM noted GROUP BY ALL
), pairs AS (
    SELECT location_type, a.species AS species_a, b.species AS species_b, count(*) AS surveys_both
    FROM noted a JOIN noted b USING (location_type, plot_name, day)
    WHERE a.species < b.species
    GROUP BY ALL
)
SELECT p.location_type, species_a, species_b, surveys, a.n AS surveys_a, b.n AS surveys_b,
       surveys_both, surveys_both * surveys / (a.n * b.n) AS lift
FROM pairs p
JOIN effort USING (location_type)
JOIN singles a ON a.location_type = p.location_type AND a.species = species_a
JOIN singles b ON b.location_type = p.location_type AND b.species = species_b
