-- uses: somatic_calls, gene_loci
WITH exonic AS (
  SELECT DISTINCT chrom, pos, true AS in_exon FROM gene_loci WHERE variant_class = 'Exon')
SELECT sample_id, count(votes) AS n_somatic, count(votes) FILTER (in_exon) AS n_exonic,
  count(*) FILTER (in_exon AND c.is_real_keep = 1) AS n_curated_exonic,
  (SELECT count(*) FROM exonic) AS exon_bases,
  n_exonic * 1e6 / (SELECT nullif(count(*), 0) FROM exonic) AS burden_per_mb
FROM (SELECT DISTINCT chrom, pos, alt, sample_id, is_real_keep FROM labelled_calls) c
LEFT JOIN somatic_calls USING (chrom, pos, alt, sample_id)
LEFT JOIN exonic USING (chrom, pos)
GROUP BY sample_id
