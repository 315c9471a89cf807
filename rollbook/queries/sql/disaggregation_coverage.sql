-- The breakdowns that each survey is set up for, and how many cells it last published.
SELECT survey_id, dimension, written AS variable,
       field = 'sex_var' OR written IS NOT NULL AS available,
       count(*) FILTER (group_name = 'total') AS n_total,
       count(*) FILTER (group_name != 'total') AS n_disaggregated
FROM catalog_variables
JOIN (VALUES ('Sex', 'sex_var'), ('Urban/Rural', 'urban_rural_var'),
             ('Wealth quintile', 'wealth_quintile_var'), ('Ethnicity', 'ethnicity_var'),
             ('Disability', 'disability_var')) AS dimensions(dimension, field) USING (field)
LEFT JOIN current_estimates USING (survey_id)
GROUP BY ALL
