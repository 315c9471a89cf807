-- Cohort members, once for the total and once for each subgroup that they belong to.
SELECT *
FROM (
  SELECT *, unnest(['total', 'sex', 'urban', 'wealth', 'ethnicity', 'disability']) AS group_name,
         unnest(['total', sex_label, location_label, wealth_label, ethnicity,
                 ['not_disabled', 'disabled'][disability + 1]]) AS group_value
  FROM cohort_members
)
WHERE group_value IS NOT NULL
