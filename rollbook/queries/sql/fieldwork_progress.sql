-- Records, households, re-sent and late deliveries per survey and interview day.
SELECT survey_id, make_timestamp(epoch_us(interviewed_at))::DATE AS interview_date,
       count(DISTINCT record_id) AS n_records, count(*) - count(DISTINCT record_id) AS n_resent,
       count(DISTINCT hhid) AS n_households,
       count(DISTINCT record_id)
         FILTER (epoch_us(received_at) - epoch_us(interviewed_at) > 168 * 3600 * 1e6) AS n_late
FROM persons WHERE interviewed_at IS NOT NULL GROUP BY ALL
