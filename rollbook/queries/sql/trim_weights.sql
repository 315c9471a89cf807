-- Walking up the sorted weights, the factor is the one at the last weight that it leaves uncapped.
WITH weights AS (
  SELECT *, 3 * avg(weight) OVER survey AS cap,
         (sum(weight) OVER survey - cap * (count(*) OVER survey - count(*) OVER lighter))
           / sum(weight) OVER lighter AS factor
  FROM (SELECT DISTINCT record_id, survey_id, weight FROM harmonize_persons WHERE weight > 0)
  WINDOW survey AS (PARTITION BY survey_id), lighter AS (PARTITION BY survey_id ORDER BY weight)
), factors AS (
  SELECT survey_id, arg_max(factor, weight) AS scale
  FROM weights WHERE factor * weight <= cap GROUP BY ALL
)
SELECT record_id, survey_id, weight, cap, least(cap, scale * weight) AS trimmed_weight
FROM weights JOIN factors USING (survey_id)
