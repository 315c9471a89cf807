-- Ownership of each asset by quintile, which should rise if the wealth index is sound.
SELECT survey_id, wealth_q, asset, count(*) AS n_households,
       count(*) FILTER (answer IN (1, 2)) AS n_answered, count(*) FILTER (answer = 1) AS n_owners,
       avg(2 - answer) FILTER (answer IN (1, 2)) AS ownership
FROM household_wealth_quintiles JOIN asset_answers USING (survey_id, row_id)
WHERE wealth_q IS NOT NULL
GROUP BY ALL
