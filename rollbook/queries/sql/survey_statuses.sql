-- Whether each catalog survey has records, and whether they can be harmonized.
WITH surveys AS (
  SELECT survey_id, CASE WHEN is_household_survey THEN 'ghs_persons' ELSE 'persons' END AS source
  FROM catalog_surveys
), records AS (
  SELECT 'persons' AS source, survey_id, count(*) AS n FROM persons GROUP BY ALL
  UNION ALL
  SELECT 'ghs_persons', survey_id, count(*) FROM ghs_persons GROUP BY ALL
)
SELECT survey_id,
       CASE WHEN n IS NULL THEN 'no_data' WHEN harmonized THEN 'done' ELSE 'missing_variable' END
         AS status,
       coalesce(n, 0) AS n_persons
FROM surveys
LEFT JOIN records USING (source, survey_id)
LEFT JOIN (SELECT DISTINCT source, survey_id, true AS harmonized FROM canonical_persons)
  USING (source, survey_id)
