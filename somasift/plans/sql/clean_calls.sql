-- uses: passing_calls
SELECT DISTINCT * EXCLUDE (cancer_type, file_name, called_at, arrived_at, chrom_no)
FROM passing_calls
