-- The share of young adults who completed at least each grade, overall and by wealth.
WITH young_adults AS (
  SELECT survey_id, highest_grade, weight, wealth
  FROM harmonize_persons JOIN catalog_surveys USING (survey_id)
  WHERE age::BIGINT - age_upper_secondary_max BETWEEN 3 AND 5
    AND highest_grade IS NOT NULL AND weight IS NOT NULL
  QUALIFY count(*) OVER (PARTITION BY survey_id) >= 10
)
SELECT survey_id, subgroup, grade::INT AS grade,
       sum(weight * (highest_grade >= grade)::INT) FILTER (weight > 0)
         / sum(weight) FILTER (weight > 0) AS share,
       count(*) AS n_unweighted
FROM (SELECT *, unnest(range(1, 13)) AS grade
      FROM (SELECT *, unnest(['total', 'q' || wealth]) AS subgroup FROM young_adults))
WHERE subgroup IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 5 AND max(weight) > 0
