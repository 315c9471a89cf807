-- Attendance by single year of age, which shows late entry and dropout.
SELECT survey_id, age, count(*) AS n_unweighted, sum(weight) FILTER (weight > 0) AS population,
       sum(weight * (1 - attending)) FILTER (weight > 0) AS out_of_school,
       sum(weight * attending) FILTER (weight > 0) / population AS attendance
FROM harmonize_persons
WHERE age IS NOT NULL AND attending IS NOT NULL AND weight IS NOT NULL
GROUP BY survey_id, age
HAVING count(*) >= 5 AND max(weight) > 0
