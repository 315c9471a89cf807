-- Each survey's variable fields, as written and as a column name; null where blank.
SELECT survey_id, field, nullif(trim(named, e' \t\r\n'), '') AS written, lower(written) AS variable,
       field IN ('age_var', 'sex_var', 'weight_var', 'school_attendance_var') AS required
FROM (SELECT survey_id, COLUMNS('_var$') FROM survey_catalog)
UNPIVOT INCLUDE NULLS (named FOR field IN (COLUMNS('_var$')))
