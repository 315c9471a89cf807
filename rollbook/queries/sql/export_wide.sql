-- One row for each estimate in the wide layout.
SELECT run_id, survey_id, country_code, country_name, survey_name, survey_type, year, subgroup_type,
       subgroup_value, generated_date, software_version, column_name,
       round(estimate * 100, 2) AS value, n_unweighted
FROM export_cells WHERE column_name IS NOT NULL
