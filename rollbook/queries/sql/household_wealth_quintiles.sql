-- Each household's asset score and wealth quintile within its survey.
WITH sorted_scores AS (
  SELECT survey_id, list(asset_score ORDER BY asset_score) AS scores, count(*) - 1 AS top
  FROM household_scores GROUP BY ALL HAVING sum(n_answers) > 0
), edges AS (
  -- Five times each edge, which keeps the interpolation in whole numbers.
  SELECT survey_id,
         [(5 - top * k % 5) * scores[top * k // 5 + 1]
          + (top * k % 5) * coalesce(scores[top * k // 5 + 2], 0) FOR k IN [1, 2, 3, 4]] AS fivefold
  FROM sorted_scores
)
SELECT survey_id, uqnr, row_id, asset_score,
       (1 + len([edge FOR edge IN fivefold IF edge < 5 * asset_score]))::INT AS wealth_q
FROM household_scores LEFT JOIN edges USING (survey_id)
WHERE uqnr IS NOT NULL
QUALIFY row_id = min(row_id) OVER (PARTITION BY survey_id, uqnr)
