-- Every series for each year from 2015 to 2030: observed, interpolated or along its trend.
WITH points AS (
  SELECT [country_iso3, indicator, level, group_name, group_value] AS series, *,
         least(greatest(estimate, 0.001), 0.999) AS limited, ln(limited / (1 - limited)) AS log_odds
  FROM indicator_trends
), calendar AS (
  SELECT *, unnest(range(2015, 2031))::INT AS year
  FROM (SELECT series, country_iso3, indicator, level, group_name, group_value,
               count(*)::INT AS n_years, max(survey_year) AS last_year,
               if(count(*) < 3, 0, regr_slope(log_odds, survey_year)) AS slope
        FROM points GROUP BY ALL)
)
SELECT y.country_iso3, y.indicator, y.level, y.group_name, y.group_value, year,
       CASE WHEN a.survey_year = year THEN a.estimate
            WHEN a.survey_year < b.survey_year THEN a.estimate
              + (b.estimate - a.estimate) * (year - a.survey_year) / (b.survey_year - a.survey_year)
            ELSE 1 / (1 + exp(-coalesce(a.log_odds, b.log_odds)
                              - slope * (year - coalesce(a.survey_year, b.survey_year))))
       END AS value,
       CASE WHEN a.survey_year = year THEN 'observed'
            WHEN a.survey_year < b.survey_year THEN 'interpolated' ELSE 'extrapolated' END AS basis,
       n_years, last_year
FROM calendar y
ASOF LEFT JOIN points a ON y.series = a.series AND year >= a.survey_year
ASOF LEFT JOIN points b ON y.series = b.series AND year <= b.survey_year
