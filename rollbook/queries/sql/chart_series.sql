-- The data of the charts of out-of-school rates by sex, completion, and literacy by wealth.
WITH placed AS (
  SELECT *, estimate * 100 AS percent,
         list_position(['primary', 'lower_secondary', 'upper_secondary'], level) AS step,
         list_position(['q1', 'q2', 'q3', 'q4', 'q5'], group_value) AS fifth
  FROM archived_cells
)
SELECT run_id, survey_id, 'oosr_by_sex' AS chart, step AS position, group_value,
       upper(group_value[1:1]) || lower(group_value[2:]) AS series, level AS x_label, percent
FROM placed WHERE indicator = 'oosr' AND group_name = 'sex' AND step > 0
UNION ALL
SELECT run_id, survey_id, 'completion_by_level', step, group_value, NULL, level, percent
FROM placed WHERE indicator = 'completion' AND group_name = 'total' AND step > 0
UNION ALL
SELECT run_id, survey_id, 'literacy_by_wealth', fifth, group_value, NULL, 'Q' || fifth, percent
FROM placed
WHERE indicator = 'literacy' AND level = 'youth_15_24' AND group_name = 'wealth' AND fifth > 0
