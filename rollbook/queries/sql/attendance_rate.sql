-- The share of children of each level's ages who attend school, at whatever level.
SELECT * FROM person_file_indicators WHERE indicator = 'attendance'
