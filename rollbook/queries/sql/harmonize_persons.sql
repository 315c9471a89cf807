-- The stacked person files in the canonical schema.
SELECT * EXCLUDE (source, copy_no) FROM canonical_persons WHERE source = 'persons'
