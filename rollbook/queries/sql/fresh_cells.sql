-- Newly computed estimates as result sets, to be checked in place of the archive's.
SELECT 0::BIGINT AS run_id, * FROM all_indicators
