-- uses: model_table, training_samples
SELECT *, n_rows - CASE split WHEN 'train' THEN n_noise ELSE 0 END AS n_kept
FROM (
  SELECT sample_id,
    CASE WHEN sample_id IN (FROM training_samples) THEN 'train' ELSE 'holdout' END AS split,
    count(*) AS n_rows, count(*) FILTER (judgement = 'KEEP' AND is_real_keep = 0) AS n_noise,
    count(*) FILTER (is_real_keep = 1) AS n_positive
  FROM model_table GROUP BY sample_id)
