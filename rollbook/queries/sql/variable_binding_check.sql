-- Which mapped variables would fail a survey, or silently come out null.
SELECT survey_id, field, variable,
       CASE WHEN variable IS NULL THEN 'unmapped' WHEN filled IS NULL THEN 'absent'
            WHEN filled = 0 THEN 'empty' ELSE 'ok' END AS status,
       coalesce(filled, 0)::BIGINT AS n_filled, required AND filled IS NULL AS blocks_run
FROM catalog_variables
LEFT JOIN (SELECT survey_id, field, sum(copies * (text IS NOT NULL)::INT) AS filled
           FROM person_cells GROUP BY ALL) USING (survey_id, field)
WHERE survey_id IN (SELECT survey_id FROM persons)
