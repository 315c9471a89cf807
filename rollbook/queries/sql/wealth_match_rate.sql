-- Per survey, how many persons got a wealth quintile from the household file.
SELECT survey_id, count(*) AS n_persons, count(*) - count(uqnr) AS n_no_key,
       count(wealth_q) AS n_matched, count(wealth_q) / count(*) AS match_rate
FROM join_household_wealth GROUP BY ALL
