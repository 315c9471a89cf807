-- The sample size that each result set's note quotes.
SELECT run_id, survey_id,
       max(CASE WHEN group_name = 'total' AND level IN ('primary', 'youth_15_24')
                THEN n_unweighted END) AS largest_n
FROM stored_estimates GROUP BY ALL
