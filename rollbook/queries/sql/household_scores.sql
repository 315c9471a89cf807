-- Every household row with its number of owned assets and of answers.
SELECT survey_id, uqnr, row_id, (count(*) FILTER (answer = 1))::INT AS asset_score,
       count(answer) AS n_answers
FROM asset_answers GROUP BY ALL
