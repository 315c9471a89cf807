-- Estimates that moved by more than 20 points since the country's previous survey.
WITH compared AS (
  SELECT c.* EXCLUDE (n_unweighted), abs(c.estimate - h.estimate) AS change
  FROM checked_cells c
  JOIN archived_cells h USING (country_iso3, indicator, level, group_name, group_value)
  WHERE h.survey_year < c.survey_year
  QUALIFY row_number() OVER (
    PARTITION BY c.run_id, c.survey_id, indicator, level, group_name, group_value
    ORDER BY h.survey_year DESC, h.survey_id DESC, h.run_id DESC) = 1
)
SELECT * EXCLUDE (change), 'TEMPORAL' AS flag_code,
       'YoY change ' || regexp_replace(printf('%.3f', change), '0{1,2}$', '') || ' > 0.2'
         AS flag_message,
       'WARNING' AS severity
FROM compared WHERE change > 0.2
