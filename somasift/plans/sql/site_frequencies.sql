-- uses: calls_in_one_group as grouped_calls, grouped_call_frequencies
SELECT chrom, pos, min(ref) AS ref, alt, count(*) AS n_calls,
  any_value(COLUMNS('^(dbsnp|esp|thousand|gnomad)'))
FROM grouped_call_frequencies GROUP BY chrom, pos, alt
