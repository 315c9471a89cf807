-- Every estimate with a standard error and 95% interval that reflect strata and clusters.
WITH stratum_sizes AS (
  SELECT survey_id, coalesce(strata, '') AS stratum,
         count(DISTINCT psu) + count(DISTINCT record_id) FILTER (psu IS NULL) AS m
  FROM harmonize_persons GROUP BY ALL
), cluster_scores AS (
  SELECT survey_id, indicator, level, group_name, group_value, share,
         coalesce(strata, '') AS stratum, psu, CASE WHEN psu IS NULL THEN record_id END AS lone,
         sum(weight * (outcome - share) / total_weight) AS z
  FROM subgroup_members
  JOIN subgroup_cells USING (source, survey_id, indicator, level, group_name, group_value)
  WHERE source = 'persons' AND group_name != 'disability' AND reason IS NULL AND weight > 0
  GROUP BY ALL
), stratum_terms AS (
  -- The clusters without anyone in the cell have a z of 0.
  SELECT survey_id, indicator, level, group_name, group_value, share, stratum, m, count(*) AS k,
         sum(z) / max(m) AS mean_z, sum(z * z) AS squares
  FROM cluster_scores JOIN stratum_sizes USING (survey_id, stratum)
  GROUP BY ALL
), errors AS (
  SELECT survey_id, indicator, level, group_name, group_value, share, sum(k)::BIGINT AS n_clusters,
         sqrt(sum(CASE WHEN m > 1 THEN m / (m - 1) * greatest(squares - m * mean_z * mean_z, 0)
                       ELSE 0 END)) AS deviation
  FROM stratum_terms GROUP BY ALL
)
SELECT survey_id, indicator, level, group_name, group_value, round(share, 6) AS estimate,
       round(deviation, 6) AS std_error,
       round(greatest(share - 1.96 * deviation, 0), 6) AS ci_low,
       round(least(share + 1.96 * deviation, 1), 6) AS ci_high, n_clusters
FROM errors
