-- uses: somatic_calls
SELECT gene, count(*) AS n_calls, count(DISTINCT (chrom, pos, alt)) AS n_sites,
  count(DISTINCT sample_id) AS n_samples,
  n_samples / (SELECT count(DISTINCT sample_id) FROM clean_calls) AS sample_share,
  max(at_site) AS top_site_samples, rank() OVER (ORDER BY n_samples DESC) AS gene_rank
FROM (SELECT *, count(*) OVER (PARTITION BY chrom, pos, alt) AS at_site FROM somatic_calls)
WHERE classification_to_remove = 0 AND gene <> 'Unknown' GROUP BY gene
