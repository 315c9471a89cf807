-- The cells that are large enough to publish.
SELECT source, survey_id, country_iso3, survey_year, indicator, level, group_name, group_value,
       estimate, n_unweighted
FROM subgroup_cells JOIN survey_catalog USING (survey_id)
WHERE reason IS NULL
