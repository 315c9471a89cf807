-- The report of a full run. Compose it with fresh_cells in place of checked_cells.
WITH done AS (
  SELECT survey_id, coalesce(q.n_estimates, 0) AS n_estimates,
         CASE WHEN q.n_estimates IS NULL THEN 0
              WHEN country_iso3 IN (SELECT country_iso3 FROM stored_estimates) THEN 6
              ELSE 5 END AS n_checks,
         coalesce(q.n_flags, 0) AS n_flags, coalesce(q.has_errors, false) AS has_errors
  FROM survey_statuses
  JOIN survey_catalog USING (survey_id)
  LEFT JOIN qa_summary q USING (survey_id)
  WHERE status = 'done'
)
SELECT * FROM survey_statuses LEFT JOIN done USING (survey_id)
