WITH files AS (
  SELECT file_name, kind, any_value(arrived_at) AS arrived_at,
    CASE kind WHEN 'maf' THEN 1 ELSE 2 END AS header_no,
    string_split(max(regexp_replace(line, '\r\z', ''))
                 FILTER (line_no = CASE kind WHEN 'maf' THEN 1 ELSE 2 END), chr(9)) AS names,
    CASE kind WHEN 'maf' THEN ['Chromosome', 'Start_position', 'Tumor_Sample_Barcode']
      ELSE ['contig', 'position', 'ref_allele', 'alt_allele', 'tumor_name', 'total_reads',
            'tumor_power', 'contaminant_lod', 't_ref_count', 't_alt_count', 't_ref_sum',
            't_alt_sum', 'n_ref_count', 'n_alt_count', 'n_ref_sum', 'n_alt_sum', 't_lod_fstar',
            'tumor_f', 'judgement', 'failure_reasons', 'context'] END AS required
  FROM delivery_lines GROUP BY file_name, kind)
SELECT *, list_sort([n FOR n IN required IF NOT list_contains(names, n)]) AS lacking,
  CASE WHEN names IS NULL THEN 'no_header' WHEN len(lacking) > 0 THEN 'missing_columns'
       ELSE 'ok' END AS status
FROM files
