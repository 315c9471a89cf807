-- The long layout of every archived result set.
SELECT run_id, survey_id,
       (row_number() OVER (PARTITION BY run_id, survey_id ORDER BY indicator_code, subgroup_type,
                           subgroup_value, group_name, group_value))::INT AS position,
       country_code, country_name, survey_name, survey_type, year, indicator_code, indicator_label,
       subgroup_type, subgroup_value, round(estimate * 100, 4) AS value, n_unweighted,
       generated_date, software_version
FROM export_cells
