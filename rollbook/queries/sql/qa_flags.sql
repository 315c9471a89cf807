-- The flags of all six checks.
SELECT * FROM qa_bounds
UNION ALL SELECT * FROM qa_small_n
UNION ALL SELECT * FROM qa_coherence
UNION ALL SELECT * FROM qa_sex_gap
UNION ALL SELECT * FROM qa_monotonicity
UNION ALL SELECT * FROM qa_temporal
