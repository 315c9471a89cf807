-- The share of primary-age pupils who are behind the grade for their age.
SELECT * FROM person_file_indicators WHERE indicator = 'repetition'
