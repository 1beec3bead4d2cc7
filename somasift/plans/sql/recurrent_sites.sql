-- uses: classed_calls, cohort_sites, population_frequencies
WITH counts AS (
  SELECT chrom, pos, alt, count(DISTINCT sample_id) AS n_samples,
    count(DISTINCT sample_id) FILTER (call_class = 'somatic') AS n_somatic,
    count(DISTINCT sample_id) FILTER (call_class = 'noise') AS n_noise
  FROM classed_calls GROUP BY ALL)
SELECT chrom, pos, ref, alt, n_samples,
  n_samples / (SELECT count(DISTINCT sample_id) FROM clean_calls) AS sample_share,
  n_somatic, n_noise, n_samples - n_somatic - n_noise AS n_germline,
  count(*) FILTER (present = 1) AS n_sources, max(af) FILTER (source = 'gnomad') AS gnomad_af
FROM cohort_sites JOIN counts USING (chrom, pos, alt)
LEFT JOIN population_frequencies USING (chrom, pos, ref, alt)
WHERE n_samples >= 2 GROUP BY chrom, pos, ref, alt, n_samples, n_somatic, n_noise
