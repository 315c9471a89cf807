-- The flags that need no history, of each survey's latest run.
SELECT * FROM qa_flags SEMI JOIN current_estimates USING (run_id, survey_id)
WHERE flag_code != 'TEMPORAL'
