-- uses: passing_calls, curated_keys
SELECT chrom, pos, sample_id, (label_at IS NOT NULL)::INTEGER AS is_real_keep,
  CASE WHEN label_at < call_at THEN 0
       ELSE (epoch_us(label_at) - epoch_us(call_at)) // 1000000 END AS wait_seconds
FROM (SELECT chrom, pos, sample_id, min(arrived_at) AS call_at FROM passing_calls GROUP BY ALL)
LEFT JOIN (SELECT chrom, pos, sample_id, min(arrived_at) AS label_at FROM curated_keys GROUP BY ALL)
  USING (chrom, pos, sample_id)
