-- Each survey's school levels, with the number of grades up to the end of each.
SELECT survey_id, band.level, band.age_min, band.age_max,
       sum(band.age_max - band.age_min + 1) OVER (PARTITION BY survey_id ORDER BY band.step)::BIGINT
         AS last_grade
FROM catalog_surveys,
     LATERAL (VALUES (1, 'primary', age_primary_min, age_primary_max),
                     (2, 'lower_secondary', age_lower_secondary_min, age_lower_secondary_max),
                     (3, 'upper_secondary', age_upper_secondary_min, age_upper_secondary_max))
       AS band(step, level, age_min, age_max)
