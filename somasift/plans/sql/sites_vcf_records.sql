-- uses: cohort_sites
SELECT 'sites.vcf' AS file_name, chrom, pos, '.' AS id, ref, alt, '.' AS qual,
  'PASS' AS filter_status, '.' AS info
FROM cohort_sites
