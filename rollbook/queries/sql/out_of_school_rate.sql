-- The share of children of each level's ages who do not attend school.
SELECT * FROM person_file_indicators WHERE indicator = 'oosr'
