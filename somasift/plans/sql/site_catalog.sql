-- uses: passing_calls
SELECT chrom, pos, min(ref) AS ref, alt, count(*) AS n_rows,
  count(DISTINCT sample_id) AS n_samples, min(called_at)::DATE AS first_day,
  max(called_at)::DATE AS last_day
FROM passing_calls GROUP BY ALL
