-- Indicators on which the poorest and richest quintiles differ by five points or more.
SELECT run_id, survey_id, indicator, level, a AS q1_estimate, b AS q5_estimate, gap_points,
       direction
FROM subgroup_pairs WHERE dimension = 'wealth' AND gap_points >= 5
