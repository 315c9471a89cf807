-- The archive without repeated rows, and with non-finite estimates as null.
SELECT DISTINCT run_id, survey_id, country_iso3, survey_year, indicator, level, group_name,
       group_value, CASE WHEN isfinite(estimate) THEN estimate END AS estimate, n_unweighted
FROM stored_estimates
