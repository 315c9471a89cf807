-- Every person with their household's wealth quintile, where it is known.
SELECT record_id, survey_id, uqnr, wealth_q
FROM ghs_persons LEFT JOIN household_wealth_quintiles USING (survey_id, uqnr)
