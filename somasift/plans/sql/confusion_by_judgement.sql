-- uses: voted_calls
SELECT judgement, count(*) AS n_rows, count(*) FILTER (is_real_keep = 1) AS n_positive,
  count(*) FILTER (pred = 1 AND is_real_keep = 1) AS tp, count(*) FILTER (pred = 1) - tp AS fp,
  n_positive - tp AS fn, n_rows - n_positive - fp AS tn
FROM voted_calls GROUP BY judgement
