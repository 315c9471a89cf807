-- One row per household row and asset.
SELECT row_id, survey_id, uqnr, replace(question, 'hwl_assets_', '') AS asset, answer
FROM ghs_households UNPIVOT INCLUDE NULLS (answer FOR question IN (COLUMNS('^hwl_assets_')))
