-- Every non-empty cell, with its estimate and any reason for withholding it.
SELECT source, survey_id, indicator, level, group_name, group_value, n_cohort,
       count(*) AS n_unweighted, sum(usable_weight) AS total_weight,
       sum(usable_weight * outcome) / total_weight AS share,
       round_even(share * 10000, 0) / 10000 AS estimate,
       CASE WHEN n_cohort < 10 THEN 'small_cohort' WHEN n_unweighted < 5 THEN 'small_cell'
            WHEN total_weight = 0 THEN 'no_weight' END AS reason
FROM subgroup_members
GROUP BY source, survey_id, indicator, level, group_name, group_value, n_cohort
