-- The archived cells that have a code, with all that the two layouts say of them.
WITH school_levels(level, short, words) AS (
  VALUES ('primary', 'prim', 'primary'), ('lower_secondary', 'lowsec', 'lower secondary'),
         ('upper_secondary', 'upsec', 'upper secondary')
), codes(indicator, level, indicator_code, stem, indicator_label) AS (
  SELECT 'oosr', level, 'OOSR.' || upper(short), 'oos_' || short, 'Out-of-school rate, ' || words
  FROM school_levels
  UNION ALL
  SELECT 'attendance', level, 'ATT.' || upper(short), 'att_' || short, 'Attendance rate, ' || words
  FROM school_levels
  UNION ALL
  SELECT 'completion', level, 'COMP.' || upper(short), 'comp_' || short,
         'Completion rate, ' || words
  FROM school_levels
  UNION ALL
  VALUES ('literacy', 'youth_15_24', 'LIT.YOUTH', 'lit_youth', 'Literacy rate, youth (15-24)'),
         ('literacy', 'adult_15plus', 'LIT.ADULT', 'lit_adult', 'Literacy rate, adults (15+)'),
         ('repetition', 'primary', 'REP.PRIM', 'rep_prim', 'Repetition rate (proxy), primary')
), subgroups(group_name, group_value, subgroup_label, suffix) AS (
  VALUES ('total', 'total', 'Total', 't'), ('sex', 'male', 'Male', 'm'),
         ('sex', 'female', 'Female', 'f'), ('urban', 'urban', 'Urban', 'u'),
         ('urban', 'rural', 'Rural', 'r'), ('wealth', 'q1', 'Quintile 1 (poorest)', 'w1'),
         ('wealth', 'q2', 'Quintile 2', 'w2'), ('wealth', 'q3', 'Quintile 3', 'w3'),
         ('wealth', 'q4', 'Quintile 4', 'w4'), ('wealth', 'q5', 'Quintile 5 (richest)', 'w5')
), breakdowns(group_name, breakdown_label) AS (
  VALUES ('total', 'Total'), ('sex', 'Sex'), ('urban', 'Location'), ('wealth', 'Wealth'),
         ('ethnicity', 'Ethnicity')
)
SELECT run_id, survey_id, s.country_iso3 AS country_code, country_name, survey_name, survey_type,
       s.survey_year AS year, indicator_code, indicator_label, group_name, group_value,
       coalesce(breakdown_label, group_name) AS subgroup_type,
       coalesce(subgroup_label, group_value) AS subgroup_value,
       stem || '_' || CASE WHEN group_name = 'ethnicity'
                           THEN 'eth_' || replace(lower(group_value[1:8]), ' ', '_')
                           ELSE suffix END AS column_name,
       estimate, n_unweighted, current_date::VARCHAR AS generated_date, '0.1.0' AS software_version
FROM archived_cells
JOIN survey_catalog s USING (survey_id)
JOIN codes USING (indicator, level)
LEFT JOIN subgroups USING (group_name, group_value)
LEFT JOIN breakdowns USING (group_name)
