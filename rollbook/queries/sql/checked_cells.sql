-- The result sets that the quality checks read.
SELECT * FROM archived_cells
