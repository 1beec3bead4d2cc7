-- uses: grouped_enriched_calls
SELECT grp, chrom, pos, ref, alt, sample_id, judgement, is_real_keep,
  COLUMNS('^(t_.*_count|t_lod|tumor_f|dbsnp|esp|thousand|gnomad|classif|log_like|pon_)')::DOUBLE
FROM grouped_enriched_calls
