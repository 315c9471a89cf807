-- The standard breakdowns of every requested indicator, over all stacked person files.
SELECT * EXCLUDE (source) FROM published_cells
WHERE source = 'persons' AND group_name != 'disability'
