-- The size of each catalog survey's layouts, from its latest archived run.
WITH latest AS (
  SELECT survey_id, max(run_id) AS run_id FROM stored_estimates GROUP BY ALL
), sizes AS (
  SELECT survey_id, run_id, count(indicator_code) AS n_long_rows,
         count(DISTINCT (subgroup_type, subgroup_value)) FILTER (column_name IS NOT NULL)
           AS n_wide_rows,
         list_unique(list(column_name) || list(column_name || '_n')) AS n_figures
  FROM latest LEFT JOIN export_cells USING (survey_id, run_id)
  GROUP BY ALL
)
SELECT survey_id, CASE WHEN run_id IS NULL THEN 'not_found' ELSE 'exported' END AS status, run_id,
       n_long_rows, n_wide_rows, (n_figures + 9 * sign(n_figures))::INT AS n_wide_columns
FROM survey_catalog LEFT JOIN sizes USING (survey_id)
