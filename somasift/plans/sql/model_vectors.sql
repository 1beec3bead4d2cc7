-- uses: filled_model_rows
SELECT row_id, chrom, pos, ref, alt, sample_id, judgement, is_real_keep,
  [*COLUMNS(* EXCLUDE (row_id, chrom, pos, ref, alt, sample_id, judgement, is_real_keep))] AS x
FROM filled_model_rows
