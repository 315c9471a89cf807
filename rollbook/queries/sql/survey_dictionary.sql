-- Each survey's provenance, design, codings, age bands and indicator targets.
SELECT survey_id, 'identification' AS section, item, trim(entry, e' \t\r\n') AS value,
       NULL::INT AS code
FROM (
  SELECT survey_id, country_name, survey_name, survey_year::VARCHAR AS survey_year, file_path,
         upper(file_format) AS file_format,
         CASE trim(survey_type, e' \t\r\n')
           WHEN 'MHHS' THEN 'Multi-Purpose Household Survey'
           WHEN 'LFS' THEN 'Labour Force Survey'
           WHEN 'DHS' THEN 'Demographic and Health Survey'
           WHEN 'MICS' THEN 'Multiple Indicator Cluster Survey (UNICEF)'
           WHEN 'HIES' THEN 'Household Income and Expenditure Survey'
           WHEN 'LSMS' THEN 'Living Standards Measurement Study'
           ELSE survey_type END AS survey_type
  FROM survey_catalog
) UNPIVOT (entry FOR item IN (COLUMNS(* EXCLUDE (survey_id))))
UNION ALL
SELECT survey_id,
       CASE WHEN field IN ('weight_var', 'strata_var', 'psu_var') THEN 'design'
            ELSE 'variables' END AS section,
       field, coalesce(written, 'Not specified'),
       CASE field WHEN 'school_attendance_var' THEN school_attendance_value_yes
            WHEN 'literacy_var' THEN literacy_value_literate
            WHEN 'urban_rural_var' THEN urban_value WHEN 'disability_var' THEN 1 END
FROM catalog_variables JOIN catalog_surveys USING (survey_id)
WHERE section = 'design' OR written IS NOT NULL
UNION ALL
SELECT survey_id, 'age_bands', level, age_min || '-' || age_max, NULL FROM school_bands
UNION ALL
SELECT DISTINCT survey_id, 'indicators', indicator,
       CASE indicator WHEN 'oosr' THEN '4.1.4' WHEN 'completion' THEN '4.1.2'
            WHEN 'literacy' THEN '4.6.1' ELSE '4.1' END,
       NULL
FROM requested_cohorts
