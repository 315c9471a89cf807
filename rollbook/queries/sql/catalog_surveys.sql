-- The catalog with its defaults applied and its indicator list split.
SELECT * REPLACE (
         coalesce(school_attendance_value_yes, 1) AS school_attendance_value_yes,
         coalesce(age_primary_min, 6) AS age_primary_min,
         coalesce(age_primary_max, 11) AS age_primary_max,
         coalesce(age_lower_secondary_min, 12) AS age_lower_secondary_min,
         coalesce(age_lower_secondary_max, 14) AS age_lower_secondary_max,
         coalesce(age_upper_secondary_min, 15) AS age_upper_secondary_min,
         coalesce(age_upper_secondary_max, 17) AS age_upper_secondary_max,
         [trim(item, e' \t\r\n') FOR item IN string_split(coalesce(indicators, ''), ',')]
           AS indicators),
       contains(lower(survey_name), 'ghs') AS is_household_survey
FROM survey_catalog
