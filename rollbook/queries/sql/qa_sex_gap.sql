-- Implausibly large gaps between male and female estimates.
SELECT run_id, survey_id, country_iso3, survey_year, indicator, level, group_name,
       'male_vs_female' AS group_value, abs(m.estimate - f.estimate) AS estimate,
       'SEX_GAP' AS flag_code,
       'Gap ' || regexp_replace(printf('%.3f', abs(m.estimate - f.estimate)), '0{1,2}$', '')
         || ' > 0.25' AS flag_message,
       'WARNING' AS severity
FROM checked_cells m
JOIN checked_cells f
  USING (run_id, survey_id, country_iso3, survey_year, indicator, level, group_name)
WHERE group_name = 'sex' AND m.group_value = 'male' AND f.group_value = 'female'
  AND abs(m.estimate - f.estimate) > 0.25
