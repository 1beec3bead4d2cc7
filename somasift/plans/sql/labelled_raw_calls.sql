-- uses: standard_calls, curated_keys
SELECT c.* EXCLUDE (is_artifact, fate, chrom_no), (k.pos IS NOT NULL)::INTEGER AS is_real_keep
FROM standard_calls c
LEFT JOIN (SELECT DISTINCT chrom, pos, sample_id FROM curated_keys) k USING (chrom, pos, sample_id)
