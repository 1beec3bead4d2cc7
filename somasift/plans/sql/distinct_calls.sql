-- uses: standard_calls
SELECT DISTINCT
  * EXCLUDE (cancer_type, file_name, called_at, arrived_at, is_artifact, fate, chrom_no)
FROM standard_calls
