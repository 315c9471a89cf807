-- How far national age bands move out-of-school rates from those under common bands.
WITH national AS (
  SELECT survey_id, level, estimate AS national_estimate, n_unweighted AS national_n
  FROM out_of_school_rate WHERE group_name = 'total'
), common AS (
  SELECT survey_id,
         CASE WHEN age <= 11 THEN 'primary' WHEN age <= 14 THEN 'lower_secondary'
              ELSE 'upper_secondary' END AS level,
         round_even(sum(weight * (1 - attending)) FILTER (weight > 0)
                    / sum(weight) FILTER (weight > 0) * 10000, 0) / 10000 AS common_estimate,
         count(*) AS common_n
  FROM harmonize_persons JOIN catalog_surveys USING (survey_id)
  WHERE list_contains(indicators, 'oosr') AND age BETWEEN 6 AND 17
    AND attending IS NOT NULL AND weight IS NOT NULL
  GROUP BY ALL
  HAVING count(*) >= 10 AND max(weight) > 0
)
SELECT *, round(national_estimate - common_estimate, 4) AS difference
FROM national FULL JOIN common USING (survey_id, level)
