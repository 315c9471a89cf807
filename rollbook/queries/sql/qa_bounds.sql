-- Estimates outside 0 to 1.
SELECT * EXCLUDE (n_unweighted), 'BOUNDS' AS flag_code,
       'Estimate ' || regexp_replace(printf('%.4f', estimate), '0{1,3}$', '') || ' outside [0,1]'
         AS flag_message,
       'ERROR' AS severity
FROM checked_cells WHERE estimate NOT BETWEEN 0 AND 1
