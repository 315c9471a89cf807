-- Known estimates, numbered within each result set and indicator.
SELECT run_id, survey_id, indicator, level, group_name, group_value,
       (row_number() OVER (PARTITION BY run_id, survey_id, indicator
                           ORDER BY level, group_name, group_value))::INT AS position,
       estimate
FROM archived_cells WHERE estimate IS NOT NULL
