-- Counts of flags per result set, clean ones included.
SELECT run_id, survey_id, n_estimates, 6 AS n_checks, count(severity) AS n_flags,
       count(*) FILTER (severity = 'ERROR') AS n_errors,
       count(*) FILTER (severity = 'WARNING') AS n_warnings, n_errors > 0 AS has_errors,
       'QA Report: 6 checks, ' || n_flags || ' flags.' AS headline
FROM (SELECT run_id, survey_id, count(*) AS n_estimates FROM checked_cells GROUP BY ALL)
LEFT JOIN qa_flags USING (run_id, survey_id)
GROUP BY run_id, survey_id, n_estimates
