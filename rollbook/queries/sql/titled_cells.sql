-- Archived cells with the titles that reports give their indicator and level.
SELECT *,
       CASE indicator WHEN 'oosr' THEN 'Out-of-school rate'
         WHEN 'attendance' THEN 'School attendance rate' WHEN 'completion' THEN 'Completion rate'
         WHEN 'literacy' THEN 'Literacy rate' WHEN 'repetition' THEN 'Repetition rate (proxy)'
         ELSE indicator END AS indicator_label,
       CASE level WHEN 'primary' THEN 'Primary education'
         WHEN 'lower_secondary' THEN 'Lower secondary education'
         WHEN 'upper_secondary' THEN 'Upper secondary education'
         WHEN 'youth_15_24' THEN 'Youth (15-24 years)' WHEN 'adult_15plus' THEN 'Adults (15+ years)'
         ELSE level END AS level_label
FROM archived_cells
