-- Like person_cells, for general household surveys with their recodes and wealth quintile.
WITH prepared AS (
  SELECT survey_id, record_id, copies,
         COLUMNS(* EXCLUDE (survey_id, record_id, copies))::VARCHAR
  FROM (SELECT * EXCLUDE (uqnr, personnr, received_at), count(*) AS copies
        FROM ghs_persons GROUP BY ALL)
  JOIN (SELECT DISTINCT * FROM ghs_recode_persons) USING (survey_id, record_id)
  JOIN (SELECT DISTINCT record_id, wealth_q FROM join_household_wealth) USING (record_id)
)
SELECT survey_id, record_id, copies, field, required,
       CASE WHEN bare NOT IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>')
             AND (variable IN ('stratum', 'psu') OR isfinite(try_cast(bare AS DOUBLE)))
            THEN regexp_replace(bare, '^(-?[0-9]+)\.0$', '\1') END AS text,
       CASE WHEN isfinite(try_cast(bare AS DOUBLE)) THEN try_cast(bare AS DOUBLE) END AS number,
       CASE WHEN number = floor(number) THEN try_cast(number AS INT) END AS whole
FROM (
  SELECT *, trim(cell, e' \t\r\n') AS bare
  FROM prepared
  UNPIVOT INCLUDE NULLS (cell FOR variable IN (COLUMNS(* EXCLUDE (survey_id, record_id, copies))))
)
JOIN catalog_variables USING (survey_id, variable)
