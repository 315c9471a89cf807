-- Per survey, the records that break each screening rule, and Whipple's index of age heaping.
WITH records AS (
  SELECT * FROM usable_persons
  JOIN (SELECT 'persons' AS source, record_id, hhid AS household FROM persons
        UNION SELECT 'ghs_persons', record_id, uqnr FROM ghs_persons) USING (source, record_id)
  WHERE copy_no = 0
), judged AS (
  SELECT survey_id, age,
         coalesce(age < 0 OR age > 120, true) AS bad_age,
         coalesce(sex NOT IN (1, 2), true) AS bad_sex,
         coalesce(highest_grade < 0 OR highest_grade > age, false) AS bad_grade,
         attending IS NULL AND EXISTS (
           SELECT 1 FROM school_bands b
           WHERE b.survey_id = r.survey_id AND r.age BETWEEN age_min AND age_max) AS no_attendance,
         household IS NOT NULL
           AND greatest(count(DISTINCT urban) OVER home, count(DISTINCT wealth) OVER home) > 1
           AS disagrees
  FROM records r
  WINDOW home AS (PARTITION BY survey_id, household)
)
SELECT survey_id, count(*) AS n_records, count(*) FILTER (bad_age) AS n_bad_age,
       count(*) FILTER (bad_sex) AS n_bad_sex, count(*) FILTER (bad_grade) AS n_bad_grade,
       count(*) FILTER (no_attendance) AS n_no_attendance,
       count(*) FILTER (disagrees) AS n_household_conflict,
       count(*) FILTER (bad_age OR bad_sex OR bad_grade OR no_attendance OR disagrees) AS n_failed,
       500 * count(*) FILTER (age BETWEEN 23 AND 62 AND age % 5 = 0)
         / nullif(count(*) FILTER (age BETWEEN 23 AND 62), 0) AS age_heaping
FROM judged GROUP BY survey_id
