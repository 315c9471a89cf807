-- Every requested indicator by each pair of sex, location and wealth, and by all three.
WITH crossed AS (
  SELECT survey_id, indicator, level, usable_weight, outcome,
         unnest(['all', sex_label, sex_label, sex_label]) AS sex,
         unnest([location_label, 'all', location_label, location_label]) AS location,
         unnest([wealth_label, wealth_label, 'all', wealth_label]) AS wealth
  FROM cohort_members WHERE source = 'persons' AND n_cohort >= 10
)
SELECT survey_id, indicator, level, sex, location, wealth,
       round_even(sum(usable_weight * outcome) / sum(usable_weight) * 10000, 0) / 10000 AS estimate,
       count(*) AS n_unweighted
FROM crossed
WHERE sex IS NOT NULL AND location IS NOT NULL AND wealth IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 5 AND sum(usable_weight) > 0
