-- uses: annotated_records
SELECT * EXCLUDE (file_name, info, ref),
  coalesce(variant_class IN ('IGR', 'Intron', 'RNA', 'lincRNA'), false)::INTEGER
    AS classification_to_remove
FROM annotated_records
QUALIFY row_number() OVER (PARTITION BY chrom, pos, alt ORDER BY file_name DESC, info DESC) = 1
