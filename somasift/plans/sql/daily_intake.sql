-- uses: standard_calls
SELECT called_at::DATE AS called_day, cancer_type, count(*) AS n_rows,
  count(*) FILTER (fate = 'passing') AS n_passing,
  count(*) FILTER (fate = 'passing' AND judgement = 'KEEP') AS n_keep,
  n_passing / n_rows AS passing_share,
  count(*) FILTER (arrived_at > called_at + INTERVAL 24 HOUR) AS n_late
FROM standard_calls GROUP BY 1, 2
