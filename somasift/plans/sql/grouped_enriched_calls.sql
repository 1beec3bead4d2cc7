-- uses: grouped_call_frequencies, site_annotations, panel_evidence
SELECT c.*, gene, variant_class, variant_type, ref_context, gc_content,
  coalesce(classification_to_remove, 0) AS classification_to_remove,
  p.* EXCLUDE (chrom, pos, n_ref_count, n_alt_count)
FROM grouped_call_frequencies c
LEFT JOIN site_annotations USING (chrom, pos, alt)
JOIN panel_evidence p
  ON p.chrom = c.chrom AND p.pos = c.pos AND p.n_ref_count IS NOT DISTINCT FROM c.n_ref_count
  AND p.n_alt_count IS NOT DISTINCT FROM c.n_alt_count
