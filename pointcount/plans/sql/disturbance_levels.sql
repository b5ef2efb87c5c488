-- The disturbance levels from mildest to most severe.
SELECT *
FROM (
    VALUES (1, 'No effect on count'), (2, 'Slight effect on count'),
           (3, 'Moderate effect on count'), (4, 'Serious effect on count')
) levels(severity, disturbance)
