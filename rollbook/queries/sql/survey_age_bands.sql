-- Each survey's school levels with their ages, last grade and school-age population.
WITH members AS (
  SELECT survey_id, age, weight
  FROM canonical_persons JOIN catalog_surveys USING (survey_id)
  WHERE (source = 'ghs_persons') = is_household_survey
)
SELECT b.*,
       CASE WHEN bool_and(status = 'done') THEN count(p.age) END AS n_persons,
       CASE WHEN bool_and(status = 'done') THEN coalesce(sum(p.weight) FILTER (p.weight > 0), 0) END
         AS population
FROM school_bands b
JOIN survey_statuses s ON s.survey_id = b.survey_id
LEFT JOIN members p ON p.survey_id = b.survey_id AND p.age BETWEEN b.age_min AND b.age_max
GROUP BY ALL
