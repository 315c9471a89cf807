-- Each country's most recent totals, combined into regional and world figures.
WITH national AS (
  SELECT indicator, level, survey_year, estimate, people, world_region
  FROM current_estimates
  JOIN (SELECT country_iso3, census_year AS survey_year, sum(population) AS people
        FROM census_counts GROUP BY ALL) USING (country_iso3, survey_year)
  LEFT JOIN countries USING (country_iso3)
  WHERE group_name = 'total' AND group_value = 'total' AND estimate BETWEEN 0 AND 1 AND people > 0
  QUALIFY row_number() OVER (PARTITION BY country_iso3, indicator, level
                             ORDER BY survey_year DESC, survey_id DESC) = 1
)
SELECT area_type, area, indicator, level, sum(estimate * people) / sum(people) AS estimate,
       sum(people)::BIGINT AS population, count(*) AS n_countries, min(survey_year) AS first_year,
       max(survey_year) AS last_year
FROM (SELECT *, unnest(['region', 'world']) AS area_type,
             unnest([coalesce(world_region, 'Unassigned'), 'World']) AS area
      FROM national)
GROUP BY ALL
