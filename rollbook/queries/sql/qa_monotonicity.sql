-- Results in which more people complete a school level than the one before it.
WITH steps AS (
  SELECT * EXCLUDE (level, estimate), level AS earlier, estimate AS earlier_rate,
         lead(level) OVER by_level AS later, lead(estimate) OVER by_level AS later_rate
  FROM (SELECT *, list_position(['primary', 'lower_secondary', 'upper_secondary'], level) AS step
        FROM checked_cells)
  WHERE indicator = 'completion' AND group_name = 'total' AND group_value = 'total' AND step > 0
  WINDOW by_level AS (PARTITION BY run_id, survey_id, country_iso3, survey_year ORDER BY step)
)
SELECT run_id, survey_id, country_iso3, survey_year, indicator, earlier || '_vs_' || later AS level,
       group_name, group_value, earlier_rate - later_rate AS estimate, 'MONOTONICITY' AS flag_code,
       earlier || ' < ' || later AS flag_message, 'WARNING' AS severity
FROM steps WHERE earlier_rate < later_rate - 0.02
