WITH headers AS (
  SELECT file_name,
    string_split(regexp_extract(arg_max(line, line_no), ': (.*)">', 1), '|') AS names
  FROM vcf_headers WHERE starts_with(line, '##INFO') GROUP BY file_name),
texts AS (
  SELECT file_name, info,
    CASE regexp_replace(chrom, '^chr', '') WHEN '23' THEN 'X' WHEN '24' THEN 'Y'
         ELSE regexp_replace(chrom, '^chr', '') END AS chrom,
    pos, ref, alt, string_split(info[14:-2], '|') AS items,
    nullif(items[list_position(names, 'Gencode_34_hugoSymbol')], '') AS gene,
    nullif(items[list_position(names, 'Gencode_34_variantClassification')], '') AS variant_class,
    nullif(items[list_position(names, 'Gencode_34_variantType')], '') AS variant_type,
    nullif(items[list_position(names, 'Gencode_34_referenceContext')], '') AS ref_context,
    items[list_position(names, 'Gencode_34_gcContent')] AS gc_text
  FROM annotated_vcf LEFT JOIN headers USING (file_name)
  WHERE starts_with(info, 'FUNCOTATION=[') AND ends_with(info, ']'))
SELECT * EXCLUDE (items, gc_text),
  CASE WHEN regexp_full_match(gc_text, '-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?')
       THEN try_cast(gc_text AS DOUBLE) END AS gc_content
FROM texts
