-- Every requested indicator of every survey, in total and by subgroup.
SELECT * FROM ghs_indicators
UNION ALL
SELECT * FROM person_file_indicators
WHERE survey_id IN (SELECT survey_id FROM catalog_surveys WHERE NOT is_household_survey)
