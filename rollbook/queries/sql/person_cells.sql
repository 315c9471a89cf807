-- For each distinct record, the cell that each catalog field names, as text and as a number.
SELECT survey_id, record_id, copies, field, required,
       CASE WHEN bare NOT IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>')
            THEN regexp_replace(bare, '^([0-9]+)\.0$', '\1') END AS text,
       CASE WHEN regexp_full_match(bare, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND isfinite(try_cast(bare AS DOUBLE)) THEN try_cast(bare AS DOUBLE) END AS number,
       CASE WHEN number = floor(number) THEN try_cast(number AS INT) END AS whole
FROM (
  SELECT *, trim(cell, e' \t\r\n') AS bare
  FROM (SELECT * EXCLUDE (hhid, interviewed_at, received_at), count(*) AS copies
        FROM persons GROUP BY ALL)
  UNPIVOT INCLUDE NULLS (cell FOR variable IN (COLUMNS(* EXCLUDE (survey_id, record_id, copies))))
)
JOIN catalog_variables USING (survey_id, variable)
