-- The records of both person tables in the canonical schema; "source" names the table.
WITH coded AS (
  SELECT source, survey_id, record_id, copies,
         max(whole) FILTER (field = 'age_var') AS age,
         max(whole) FILTER (field = 'sex_var') AS sex_code,
         max(number) FILTER (field = 'weight_var') AS weight,
         max(text) FILTER (field = 'strata_var') AS strata,
         max(text) FILTER (field = 'psu_var') AS psu,
         max(whole) FILTER (field = 'school_attendance_var') AS attendance_code,
         max(whole) FILTER (field = 'highest_grade_var') AS highest_grade,
         max(whole) FILTER (field = 'highest_level_var') AS highest_level,
         max(whole) FILTER (field = 'literacy_var') AS literacy_code,
         max(whole) FILTER (field = 'urban_rural_var') AS location_code,
         max(whole) FILTER (field = 'wealth_quintile_var' AND whole BETWEEN 1 AND 5) AS wealth,
         max(text) FILTER (field = 'ethnicity_var') AS ethnicity,
         max(whole) FILTER (field = 'disability_var') AS disability_code
  FROM (SELECT 'persons' AS source, * FROM person_cells
        UNION ALL
        SELECT 'ghs_persons', * FROM household_survey_cells)
  GROUP BY ALL
  HAVING count_if(required) = 4
)
SELECT source, record_id, survey_id, age,
       sex_code + (bool_and(sex_code IN (0, 1)) OVER (PARTITION BY source, survey_id))::INT AS sex,
       weight, strata, psu, (attendance_code = school_attendance_value_yes)::INT AS attending,
       highest_grade, highest_level, (literacy_code = literacy_value_literate)::INT AS literate,
       (location_code = urban_value)::INT AS urban, wealth, ethnicity,
       (disability_code = 1)::INT AS disability, unnest(range(copies)) AS copy_no
FROM coded JOIN catalog_surveys USING (survey_id)
