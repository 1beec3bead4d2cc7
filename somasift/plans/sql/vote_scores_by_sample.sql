-- uses: voted_calls
SELECT sample_id, count(*) AS n_rows, count(*) FILTER (is_real_keep = 1) AS n_positive,
  count(*) FILTER (pred = 1 AND is_real_keep = 1) AS tp, count(*) FILTER (pred = 1) - tp AS fp,
  n_positive - tp AS fn, n_rows - n_positive - fp AS tn,
  coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
  coalesce(tp / nullif(n_positive, 0), 0) AS recall
FROM voted_calls GROUP BY sample_id
