-- The indicators of the general household surveys, with wealth from household assets.
SELECT * EXCLUDE (source) FROM published_cells
WHERE source = 'ghs_persons' AND group_name != 'disability'
