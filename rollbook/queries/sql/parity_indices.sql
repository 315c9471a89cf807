-- Sex, location and wealth parity indices of every archived indicator.
SELECT run_id, survey_id, indicator, level, dimension, a / nullif(b, 0) AS ratio,
       CASE WHEN a <= b THEN a / b ELSE 2 - b / a END AS adjusted
FROM subgroup_pairs WHERE a BETWEEN 0 AND 1 AND b BETWEEN 0 AND 1 AND a + b > 0
