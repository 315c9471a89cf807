-- The headline table of each result set.
SELECT run_id, survey_id, indicator, level,
       (row_number() OVER (PARTITION BY run_id, survey_id ORDER BY indicator, level))::INT
         AS position,
       indicator_label, level_label, printf('%.1f%%', estimate * 100) AS percent_text,
       format('{:,}', n_unweighted) AS n_text
FROM titled_cells WHERE group_name = 'total' AND group_value = 'total'
