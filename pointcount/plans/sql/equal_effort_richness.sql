WITH abundances AS (
    SELECT level, location_type, if(level = 'unit', admin_unit_code, NULL) AS unit, count(*) AS own
    FROM observation_archive, (VALUES ('habitat'), ('unit')) levels (level)
    WHERE scientific_name IS NOT NULL
    GROUP BY level, location_type, unit, scientific_name
), sized AS (
    SELECT *, sum(own) OVER (PARTITION BY level, location_type, unit)::BIGINT AS n FROM abundances
), efforts AS (
    SELECT *, unnest(list_distinct([least(100 << step, n) FOR step IN range(40)])) AS effort FROM sized
)
SELECT level, location_type, unit AS admin_unit_code, effort, n AS observations,
       count(*) AS unique_species,
       sum(CASE WHEN own + effort > n THEN 1
                ELSE 1 - exp(lgamma(n - own + 1) - lgamma(n - own - effort + 1)
                             - lgamma(n + 1) + lgamma(n - effort + 1)) END) AS expected_species
FROM efforts
GROUP BY ALL
