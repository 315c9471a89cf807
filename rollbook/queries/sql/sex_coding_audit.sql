-- Which surveys are taken to code sex as 0 and 1, and the counts that follow.
SELECT survey_id, count(*) FILTER (whole = 0) AS n_zero, count(*) FILTER (whole = 1) AS n_one,
       count(*) FILTER (whole = 2) AS n_two, count(*) FILTER (whole NOT IN (0, 1, 2)) AS n_other,
       count(*) FILTER (whole IS NULL) AS n_null, n_two + n_other = 0 AS recoded,
       count(*) FILTER (sex = 1) AS n_male, count(*) FILTER (sex = 2) AS n_female
FROM harmonize_persons JOIN person_cells USING (survey_id, record_id)
WHERE field = 'sex_var'
GROUP BY survey_id
