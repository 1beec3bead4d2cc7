-- uses: voted_calls
SELECT CASE n WHEN 0 THEN 'caller' ELSE 'votes_' || n END AS rule,
  count(*) FILTER (selected) AS n_selected, count(*) FILTER (selected AND is_real_keep = 1) AS tp,
  count(*) FILTER (selected AND is_real_keep = 0 AND judgement = 'KEEP') AS fp_noise,
  n_selected - tp - fp_noise AS fp_other, count(*) FILTER (is_real_keep = 1) - tp AS fn,
  coalesce(tp / nullif(n_selected, 0), 0) AS "precision",
  coalesce(tp / nullif(tp + fn, 0), 0) AS recall
FROM (
  SELECT *, CASE n WHEN 0 THEN judgement = 'KEEP' ELSE votes >= n END AS selected
  FROM (SELECT *, unnest(range(6)) AS n FROM voted_calls))
GROUP BY n
