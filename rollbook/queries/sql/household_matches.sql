-- Every household of either table, and whether it has its other half.
SELECT survey_id, uqnr, coalesce(members, 0) AS n_persons, coalesce(visits, 0) AS n_household_rows,
       CASE WHEN members IS NULL THEN 'no_persons' WHEN visits IS NULL THEN 'no_household'
            ELSE 'matched' END AS status,
       asset_score
FROM (SELECT survey_id, uqnr, count(*) AS members FROM ghs_persons GROUP BY ALL)
FULL JOIN (SELECT survey_id, uqnr, count(*) AS visits, arg_min(asset_score, row_id) AS asset_score
           FROM household_scores GROUP BY ALL) USING (survey_id, uqnr)
WHERE uqnr IS NOT NULL
