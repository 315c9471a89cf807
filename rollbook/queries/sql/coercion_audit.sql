-- How many cells of each numeric variable are missing, usable, or lost in parsing.
SELECT survey_id, field,
       sum(copies * (text IS NULL)::INT)::BIGINT AS n_missing,
       sum(copies * (whole IS NOT NULL)::INT)::BIGINT AS n_whole,
       sum(copies * (number IS NOT NULL AND whole IS NULL)::INT)::BIGINT AS n_other_number,
       sum(copies * (text IS NOT NULL AND number IS NULL)::INT)::BIGINT AS n_unparsed
FROM person_cells
WHERE field NOT IN ('strata_var', 'psu_var', 'ethnicity_var')
GROUP BY ALL
