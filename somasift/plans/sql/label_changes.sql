-- uses: labelled_calls, delivered_curated_loci
SELECT chrom, pos, sample_id, is_real_keep AS old_label,
  (n_lines IS NOT NULL)::INTEGER AS new_label, count(*) AS n_calls
FROM labelled_calls LEFT JOIN delivered_curated_loci USING (chrom, pos, sample_id)
WHERE sample_id IN (SELECT sample_id FROM delivered_curated_loci) AND old_label <> new_label
GROUP BY ALL
