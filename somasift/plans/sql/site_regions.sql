-- uses: cohort_sites
SELECT s.chrom, pos, ref, alt, gene, coalesce(variant_class, 'IGR') AS variant_class
FROM cohort_sites s
LEFT JOIN gene_features g ON g.chrom = s.chrom AND pos BETWEEN start_pos AND end_pos
QUALIFY row_number() OVER (
  PARTITION BY s.chrom, pos, alt ORDER BY priority, gene, g.variant_class) = 1
