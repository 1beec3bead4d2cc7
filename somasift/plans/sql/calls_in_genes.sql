-- uses: labelled_calls, gene_loci
SELECT gene, count(DISTINCT (chrom, pos)) AS n_bases,
  count(DISTINCT (chrom, pos, alt)) FILTER (alt IS NOT NULL) AS n_sites,
  count(DISTINCT sample_id) AS n_samples,
  count(DISTINCT (chrom, pos, sample_id)) FILTER (is_real_keep = 1) AS n_curated
FROM (SELECT DISTINCT gene, chrom, pos FROM gene_loci) LEFT JOIN labelled_calls USING (chrom, pos)
GROUP BY gene
