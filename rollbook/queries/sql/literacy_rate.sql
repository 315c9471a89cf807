-- The share of young people, and of adults, who are literate.
SELECT * FROM person_file_indicators WHERE indicator = 'literacy'
