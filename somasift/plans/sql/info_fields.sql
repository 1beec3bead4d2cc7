-- uses: population_records
SELECT source, chrom, pos, ref, alt,
  [e[4:] FOR e IN entries IF starts_with(e, 'AF=')][1] AS info_af,
  [e[5:] FOR e IN entries IF starts_with(e, 'CAF=')][1] AS info_caf,
  [e[5:] FOR e IN entries IF starts_with(e, 'MAF=')][1] AS info_maf,
  [e[4:] FOR e IN entries IF starts_with(e, 'AC=')][1] AS info_ac,
  [e[4:] FOR e IN entries IF starts_with(e, 'AN=')][1] AS info_an,
  [e[4:] FOR e IN entries IF starts_with(e, 'DP=')][1] AS info_dp,
  list_contains([split_part(e, '=', 1) FOR e IN entries], 'COMMON') AS is_common,
  list_unique([split_part(e, '=', 1) FOR e IN entries])::INTEGER AS n_keys
FROM (
  SELECT *, [e FOR e IN string_split(coalesce(nullif(info, '.'), ''), ';') IF e <> ''] AS entries
  FROM population_records)
