-- The gaps that each result set's note highlights: the first eight in reporting order.
SELECT run_id, survey_id,
       (row_number() OVER (
          PARTITION BY run_id, survey_id
          ORDER BY list_position(indicators, indicator) NULLS LAST, indicator,
                   list_position(['primary', 'lower_secondary', 'upper_secondary', 'youth_15_24',
                                  'adult_15plus'], level) NULLS LAST,
                   level, dimension DESC))::INT AS position,
       indicator, level, dimension, gap_points, direction,
       printf('%s, %s: %.1f percentage points %s %s.', indicator_label,
              CASE WHEN level_label = level THEN level ELSE lower(level_label) END,
              gap_points, direction,
              CASE dimension WHEN 'wealth' THEN 'in the poorest fifth than in the richest'
                   ELSE 'in rural than in urban areas' END) AS sentence
FROM subgroup_pairs LEFT JOIN catalog_surveys USING (survey_id)
WHERE (dimension = 'wealth' AND gap_points >= 5) OR (dimension = 'location' AND gap_points >= 3)
QUALIFY position <= 8
