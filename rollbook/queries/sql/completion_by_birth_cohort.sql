-- Completion of each level by five-year birth cohort, pooled over each country's surveys.
WITH members AS (
  SELECT country_iso3, survey_id, level, (5 * floor((survey_year - age) / 5))::INT AS birth_cohort,
         weight, highest_grade >= last_grade AS completed,
         unnest(['total', 'sex', 'urban', 'wealth']) AS group_name,
         unnest(['total', CASE sex WHEN 1 THEN 'male' WHEN 2 THEN 'female' ELSE sex::VARCHAR END,
                 ['rural', 'urban'][urban + 1], 'q' || wealth]) AS group_value
  FROM usable_persons JOIN school_bands USING (survey_id)
  WHERE weight > 0 AND highest_grade IS NOT NULL AND age BETWEEN age_max + 3 AND 99
), rates AS (
  SELECT country_iso3, level, birth_cohort, group_name, group_value, survey_id, count(*) AS n,
         sum(weight * completed::INT) / sum(weight) AS rate
  FROM members WHERE group_value IS NOT NULL GROUP BY ALL
), pooled AS (
  SELECT country_iso3, level, birth_cohort, group_name, group_value,
         sum(rate * n) / sum(n) AS estimate, min(rate) AS lowest_rate, max(rate) AS highest_rate,
         sum(n)::BIGINT AS n_records, count(*) AS n_surveys
  FROM rates GROUP BY ALL
)
SELECT * FROM pooled
SEMI JOIN (SELECT * FROM pooled WHERE group_name = 'total' AND n_records >= 10)
  USING (country_iso3, level, birth_cohort)
WHERE n_records >= 5
