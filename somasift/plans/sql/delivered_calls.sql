-- uses: delivered_line_verdicts
SELECT file_name, line_no, v[1] AS chrom, v[2]::BIGINT AS pos, v[3] AS ref, v[4] AS alt,
  v[5] AS sample_id, v[6]::BIGINT AS total_reads, v[7]::DOUBLE AS tumor_power,
  v[8]::DOUBLE AS contaminant_lod, v[9]::BIGINT AS t_ref_count, v[10]::BIGINT AS t_alt_count,
  v[11]::BIGINT AS t_ref_sum, v[12]::BIGINT AS t_alt_sum, v[13]::BIGINT AS n_ref_count,
  v[14]::BIGINT AS n_alt_count, v[15]::BIGINT AS n_ref_sum, v[16]::BIGINT AS n_alt_sum,
  v[17]::DOUBLE AS t_lod_fstar, v[18]::DOUBLE AS tumor_f, v[19] AS judgement,
  v[20] AS failure_reasons, v[21] AS context
FROM delivered_line_verdicts WHERE kind = 'call_stats' AND verdict = 'good'
