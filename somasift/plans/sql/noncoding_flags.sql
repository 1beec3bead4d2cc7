-- uses: annotated_records
SELECT file_name, chrom, pos, alt, variant_class,
  coalesce(variant_class IN ('IGR', 'Intron', 'RNA', 'lincRNA'), false)::INTEGER
    AS classification_to_remove
FROM annotated_records
