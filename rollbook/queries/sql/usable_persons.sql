-- The harmonized records that a run uses: each survey's, from the table that its name calls for.
SELECT p.*, country_iso3, survey_year
FROM canonical_persons p JOIN catalog_surveys USING (survey_id)
WHERE is_household_survey = (source = 'ghs_persons')
