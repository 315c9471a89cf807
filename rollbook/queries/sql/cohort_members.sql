-- Each person in each cohort that they count toward, with their outcome and subgroup labels.
SELECT *,
       CASE indicator
         WHEN 'oosr' THEN 1 - attending
         WHEN 'attendance' THEN attending
         WHEN 'completion' THEN (highest_grade >= min_grade)::INT
         WHEN 'literacy' THEN literate
         ELSE CASE WHEN attending = 1 THEN (highest_grade < age - age_min)::INT END
       END AS outcome,
       greatest(weight, 0) AS usable_weight,
       CASE sex WHEN 1 THEN 'male' WHEN 2 THEN 'female' ELSE sex::VARCHAR END AS sex_label,
       CASE urban WHEN 1 THEN 'urban' WHEN 0 THEN 'rural' END AS location_label,
       'q' || wealth AS wealth_label,
       count(*) OVER (PARTITION BY source, survey_id, indicator, level) AS n_cohort
FROM canonical_persons JOIN requested_cohorts USING (survey_id)
WHERE age BETWEEN age_min AND age_max AND weight IS NOT NULL AND outcome IS NOT NULL
