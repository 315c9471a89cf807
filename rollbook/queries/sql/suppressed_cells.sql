-- The cells withheld for small samples or unusable weights, with the reason.
SELECT survey_id, indicator, level, group_name, group_value, n_unweighted, n_cohort, reason
FROM subgroup_cells
WHERE source = 'persons' AND group_name != 'disability' AND reason IS NOT NULL
