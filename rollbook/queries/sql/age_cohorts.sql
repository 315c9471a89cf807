-- Each survey's cohorts with their ages, required grade and number of eligible persons.
SELECT c.*,
       (SELECT count(*) FROM harmonize_persons p
        WHERE p.survey_id = c.survey_id AND p.age BETWEEN c.age_min AND c.age_max) AS n_in_range,
       (SELECT count(*) FROM cohort_members m
        WHERE m.source = 'persons' AND m.survey_id = c.survey_id AND m.indicator = c.indicator
          AND m.level = c.level) AS n_eligible
FROM requested_cohorts c
