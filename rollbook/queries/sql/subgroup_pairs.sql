-- The estimates of a disadvantaged subgroup (a) beside those it is compared with (b).
SELECT run_id, survey_id, indicator, level, x.indicator_label, x.level_label,
       replace(group_name, 'urban', 'location') AS dimension, x.estimate AS a, y.estimate AS b,
       abs(a - b) * 100 AS gap_points, CASE WHEN a > b THEN 'higher' ELSE 'lower' END AS direction
FROM titled_cells x JOIN archived_cells y USING (run_id, survey_id, indicator, level, group_name)
WHERE (group_name, x.group_value, y.group_value)
   IN (('sex', 'female', 'male'), ('urban', 'rural', 'urban'), ('wealth', 'q1', 'q5'))
