-- The share who passed a level's last grade, among those 3 to 5 years past its ages.
SELECT * FROM person_file_indicators WHERE indicator = 'completion'
