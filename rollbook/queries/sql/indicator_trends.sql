-- Current results as country time series, with the yearly change between surveys.
WITH yearly AS (
  SELECT country_iso3, indicator, level, group_name, group_value, survey_year,
         max(survey_id) AS survey_id, arg_max(estimate, survey_id) AS estimate
  FROM current_estimates WHERE estimate BETWEEN 0 AND 1 GROUP BY ALL
)
SELECT *, lag(survey_year) OVER series AS previous_year,
       (estimate - lag(estimate) OVER series) / (survey_year - previous_year) AS annual_change,
       lead(survey_year) OVER series IS NULL AS is_latest
FROM yearly
WINDOW series AS (PARTITION BY country_iso3, indicator, level, group_name, group_value
                  ORDER BY survey_year)
