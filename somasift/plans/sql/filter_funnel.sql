-- uses: classed_calls
SELECT sample_id, count(*) FILTER (is_raw) AS n_raw,
  count(*) FILTER (fate = 'dropped_contig') AS n_dropped_contig,
  count(*) FILTER (fate = 'artifact') AS n_artifact,
  count(*) FILTER (fate = 'unknown_contig') AS n_unknown_contig,
  count(*) FILTER (fate = 'passing') - count(*) FILTER (NOT is_raw) AS n_repeats,
  count(*) FILTER (NOT is_raw) AS n_clean, count(*) FILTER (fate = 'somatic') AS n_somatic,
  count(*) FILTER (fate = 'noise') AS n_noise, count(*) FILTER (fate = 'germline') AS n_germline
FROM (
  SELECT sample_id, true AS is_raw, fate FROM standard_calls
  UNION ALL SELECT sample_id, false, call_class FROM classed_calls)
GROUP BY sample_id
