-- The figures that each rerun of a survey added, removed or changed.
WITH reruns AS (
  SELECT survey_id, run_id, lag(run_id) OVER (PARTITION BY survey_id ORDER BY run_id)
           AS previous_run_id
  FROM (SELECT DISTINCT survey_id, run_id FROM stored_estimates)
  QUALIFY previous_run_id IS NOT NULL
), newer AS (
  SELECT r.*, indicator, level, group_name, group_value, true AS in_newer,
         estimate AS new_estimate, n_unweighted AS new_n
  FROM reruns r JOIN archived_cells c ON c.survey_id = r.survey_id AND c.run_id = r.run_id
), older AS (
  SELECT r.*, indicator, level, group_name, group_value, true AS in_older,
         estimate AS old_estimate, n_unweighted AS old_n
  FROM reruns r JOIN archived_cells c ON c.survey_id = r.survey_id AND c.run_id = r.previous_run_id
)
SELECT run_id, survey_id, indicator, level, group_name, group_value, previous_run_id,
       CASE WHEN in_older IS NULL THEN 'added' WHEN in_newer IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
       old_estimate, new_estimate, old_n, new_n
FROM newer
FULL JOIN older
  USING (survey_id, run_id, previous_run_id, indicator, level, group_name, group_value)
WHERE change_type != 'changed' OR old_estimate IS DISTINCT FROM new_estimate
   OR old_n IS DISTINCT FROM new_n
