-- Subgroups whose attendance and out-of-school rates do not add up to one.
SELECT run_id, survey_id, country_iso3, survey_year, 'attendance+oosr' AS indicator, level,
       group_name, group_value, a.estimate + o.estimate AS estimate, 'COHERENCE' AS flag_code,
       'att+oosr differs from 1 by '
         || regexp_replace(printf('%.3f', abs(a.estimate + o.estimate - 1)), '0{1,2}$', '')
         AS flag_message,
       'WARNING' AS severity
FROM checked_cells a
JOIN checked_cells o
  USING (run_id, survey_id, country_iso3, survey_year, level, group_name, group_value)
WHERE a.indicator = 'attendance' AND o.indicator = 'oosr'
  AND abs(a.estimate + o.estimate - 1) > 0.05
