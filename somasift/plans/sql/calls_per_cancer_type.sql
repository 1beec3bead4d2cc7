-- uses: passing_calls, curated_keys
SELECT DISTINCT cancer_type AS grp,
  c.* EXCLUDE (cancer_type, file_name, called_at, arrived_at, chrom_no),
  (k.pos IS NOT NULL)::INTEGER AS is_real_keep
FROM passing_calls c
LEFT JOIN (SELECT DISTINCT chrom, pos, sample_id FROM curated_keys) k USING (chrom, pos, sample_id)
