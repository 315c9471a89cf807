-- The cells of each survey's latest run.
SELECT * FROM archived_cells QUALIFY run_id = max(run_id) OVER (PARTITION BY survey_id)
