-- uses: distinct_model_rows
SELECT row_id, chrom, pos, ref, alt, sample_id, judgement, is_real_keep,
  coalesce(
    COLUMNS(* EXCLUDE (row_id, chrom, pos, ref, alt, sample_id, judgement, is_real_keep)),
    avg(COLUMNS(* EXCLUDE (row_id, chrom, pos, ref, alt, sample_id, judgement, is_real_keep)))
      OVER (),
    0) AS "\0"
FROM distinct_model_rows
