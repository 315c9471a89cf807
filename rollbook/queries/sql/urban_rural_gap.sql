-- Indicators on which rural and urban areas differ by three points or more.
SELECT run_id, survey_id, indicator, level, a AS rural_estimate, b AS urban_estimate, gap_points,
       direction
FROM subgroup_pairs WHERE dimension = 'location' AND gap_points >= 3
