-- The age range of every level of every indicator that a survey requests.
SELECT cohort.*
FROM (
  SELECT survey_id, unnest(['oosr', 'attendance']) AS indicator, level, age_min, age_max,
         NULL::INT AS min_grade
  FROM school_bands
  UNION ALL
  SELECT survey_id, 'completion', level, age_max + 3, age_max + 5, last_grade::INT FROM school_bands
  UNION ALL
  SELECT survey_id, 'repetition', level, age_min, age_max, NULL
  FROM school_bands WHERE level = 'primary'
  UNION ALL
  SELECT survey_id, 'literacy', unnest(['youth_15_24', 'adult_15plus']), 15, unnest([24, 99]), NULL
  FROM survey_catalog
) AS cohort
JOIN catalog_surveys USING (survey_id)
WHERE list_contains(indicators, indicator)
