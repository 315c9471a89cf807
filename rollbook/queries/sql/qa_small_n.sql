-- Estimates that rest on fewer than 30 persons.
SELECT * EXCLUDE (n_unweighted), 'SMALL_N' AS flag_code,
       'Only ' || n_unweighted || ' obs (threshold 30)' AS flag_message, 'WARNING' AS severity
FROM checked_cells WHERE n_unweighted < 30
