-- The attendance, grade, location and disability recodes of general household surveys.
SELECT record_id, survey_id,
       CASE edu_attend WHEN 1 THEN 1 WHEN 2 THEN 0 WHEN 3 THEN 0 END AS attend_recode,
       CASE WHEN education BETWEEN 0 AND 12 THEN education
            WHEN education BETWEEN 13 AND 29 THEN 12 END AS grade_recode,
       CASE WHEN geotype = 1 THEN 1 WHEN geotype != 1 THEN 0 END AS urban_recode,
       disab AS disability_recode
FROM ghs_persons JOIN catalog_surveys USING (survey_id)
WHERE is_household_survey
