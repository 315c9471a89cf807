-- The latest archived estimates, with those of the pilot countries' surveys recomputed.
WITH recomputed AS (
  SELECT survey_id FROM catalog_surveys JOIN survey_statuses USING (survey_id)
  WHERE status = 'done' AND upper(country_iso3) IN ('XAA', 'XAB', 'XAC', 'XAV')
    AND list_has_any(indicators, ['attendance', 'literacy'])
)
SELECT *, 'fresh' AS origin FROM all_indicators SEMI JOIN recomputed USING (survey_id)
UNION ALL
SELECT * EXCLUDE (run_id), 'kept' FROM current_estimates ANTI JOIN recomputed USING (survey_id)
