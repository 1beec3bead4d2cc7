-- uses: clean_calls, curated_keys, contigs
SELECT chrom, pos, sample_id,
  CASE WHEN chrom NOT IN (SELECT chrom FROM contigs) THEN 'other_contig'
       WHEN sample_id NOT IN (SELECT tumor_name FROM call_stats) THEN 'unknown_sample'
       WHEN was_called THEN 'artifact_filter' ELSE 'never_called' END AS cause,
  n_curated_rows
FROM (SELECT chrom, pos, sample_id, count(*) AS n_curated_rows FROM curated_keys GROUP BY ALL)
LEFT JOIN (SELECT DISTINCT chrom, pos, sample_id, true AS was_called FROM standard_calls)
  USING (chrom, pos, sample_id)
ANTI JOIN clean_calls USING (chrom, pos, sample_id)
