-- Each survey's unusable sampling weights, and how uneven the usable ones are.
SELECT survey_id, count(*) AS n_persons, count(*) FILTER (weight IS NULL) AS n_null,
       count(*) FILTER (weight <= 0) AS n_non_positive, n_null + n_non_positive AS n_bad,
       sum(weight) FILTER (weight > 0) AS weight_sum, min(weight) FILTER (weight > 0) AS weight_min,
       max(weight) FILTER (weight > 0) AS weight_max,
       weight_sum * weight_sum / sum(weight * weight) FILTER (weight > 0) AS effective_n
FROM harmonize_persons
GROUP BY survey_id
