-- Every requested indicator for persons with and without a disability.
SELECT * EXCLUDE (source) FROM published_cells
WHERE source = 'persons' AND group_name = 'disability'
