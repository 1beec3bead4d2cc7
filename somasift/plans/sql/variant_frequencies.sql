-- uses: population_frequencies
SELECT chrom, pos, ref, alt,
  max(af) FILTER (source = 'dbsnp') AS dbsnp_af, max(present) FILTER (source = 'dbsnp') AS dbsnp,
  max(af) FILTER (source = 'esp') AS esp_af, max(present) FILTER (source = 'esp') AS esp,
  max(af) FILTER (source = 'thousand') AS thousand_af,
  max(present) FILTER (source = 'thousand') AS thousand,
  max(af) FILTER (source = 'gnomad') AS gnomad_af, max(present) FILTER (source = 'gnomad') AS gnomad
FROM population_frequencies GROUP BY ALL
