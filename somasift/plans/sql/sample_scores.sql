-- uses: voted_calls, sample_folds
SELECT sample_id, fold, count(*) AS n_rows, count(*) FILTER (is_real_keep = 1) AS n_positive,
  count(*) FILTER (ballots[fold] = 1 AND is_real_keep = 1) AS tp,
  count(*) FILTER (ballots[fold] = 1 AND is_real_keep = 0) AS fp,
  coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
  coalesce(tp / nullif(n_positive, 0), 0) AS recall
FROM voted_calls JOIN sample_folds USING (sample_id)
WHERE is_real_keep = 1 OR judgement IS DISTINCT FROM 'KEEP' GROUP BY sample_id, fold
