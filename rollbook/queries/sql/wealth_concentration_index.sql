-- How strongly being out of school concentrates among poorer children.
WITH ranked AS (
  SELECT survey_id, level, weight, outcome,
         (sum(weight) OVER (PARTITION BY survey_id, level ORDER BY wealth)
          - sum(weight) OVER (PARTITION BY survey_id, level, wealth) / 2)
         / sum(weight) OVER (PARTITION BY survey_id, level) AS wealth_rank
  FROM cohort_members
  WHERE source = 'persons' AND indicator = 'oosr' AND weight > 0 AND wealth IS NOT NULL
)
SELECT survey_id, level, count(*) AS n_unweighted,
       round(sum(weight * outcome) / sum(weight), 6) AS rate,
       round(2 * sum(weight * outcome * wealth_rank) / sum(weight * outcome) - 1, 6)
         AS concentration
FROM ranked
GROUP BY ALL
HAVING count(*) >= 10 AND max(outcome) = 1
