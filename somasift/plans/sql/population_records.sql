SELECT split_part(file_name, '_', 1) AS source,
  CASE regexp_replace(chrom, '^chr', '') WHEN '23' THEN 'X' WHEN '24' THEN 'Y'
       ELSE regexp_replace(chrom, '^chr', '') END AS chrom,
  pos, id, ref, alt, qual, filter_status, info
FROM population_vcf WHERE NOT contains(file_name, 'parsed')
