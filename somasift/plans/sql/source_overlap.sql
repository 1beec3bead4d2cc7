-- uses: classed_calls, site_frequencies
SELECT call_class, dbsnp, esp, thousand, gnomad, count(*) AS n_calls,
  count(DISTINCT (chrom, pos, alt)) AS n_sites,
  count(*) / sum(count(*)) OVER (PARTITION BY call_class) AS class_share
FROM classed_calls JOIN site_frequencies USING (chrom, pos, alt)
GROUP BY call_class, dbsnp, esp, thousand, gnomad
